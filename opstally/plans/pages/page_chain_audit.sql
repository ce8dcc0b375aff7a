WITH pages AS (
    SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS response
    FROM cost_pages
), checked AS (
    SELECT fetch_id, page_no,
           list_contains(
               json_type(response, ['$.ResultsByTime', '$.DimensionValues', '$.Accounts']),
               'ARRAY') IS TRUE AS readable,
           (response ->> 'NextToken') IS NOT NULL AS continues,
           len(json_extract(response, '$.ResultsByTime[*].Groups[*]'))
           + len(json_extract(response, '$.DimensionValues[*]'))
           + len(json_extract(response, '$.Accounts[*]')) AS items
    FROM pages
)
SELECT fetch_id, count(*) AS pages, max(page_no) AS last_page,
       greatest(max(page_no), 0) - count(*) FILTER (page_no >= 1) AS missing_pages,
       count(*) FILTER (NOT readable) AS unreadable_pages,
       last(readable AND continues ORDER BY page_no) AS open_ended,
       coalesce(sum(items), 0)::BIGINT AS entries,
       missing_pages = 0 AND unreadable_pages = 0 AND NOT open_ended AS complete
FROM checked
GROUP BY fetch_id

WITH pages AS (
    SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS response
    FROM cost_pages
), periods AS (
    SELECT * EXCLUDE (response), unnest(json_extract(response, '$.ResultsByTime[*]')) AS result
    FROM pages
), entries AS (
    SELECT * EXCLUDE (result), unnest(json_extract(result, '$.Groups[*]')) AS entry,
           json_extract_string(result, ['$.TimePeriod.Start', '$.TimePeriod.End']) AS bounds
    FROM periods
), cost_groups AS (
    SELECT *, json_extract_string(entry, '$.Keys[*]') AS keys,
           list_transform(bounds, lambda d:
               if(regexp_full_match(d, '\d{4}-\d\d-\d\d'), try_cast(d AS DATE), NULL)) AS dates,
           list_transform(
               json_extract_string(entry, ['$.Metrics.AmortizedCost.Amount',
                                           '$.Metrics.UnblendedCost.Amount',
                                           '$.Metrics.UsageQuantity.Amount']),
               lambda a: if(regexp_full_match(a, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'),
                            try_cast(a AS DECIMAL(28, 10)), NULL)) AS amounts
    FROM entries
), complete AS (
    SELECT fetch_id FROM pages WHERE layout = 'account' GROUP BY fetch_id
    HAVING min(page_no) = 1 AND max(page_no) = count(*)
       AND bool_and(json_type(response, '$.ResultsByTime') IS NOT DISTINCT FROM 'ARRAY')
       AND last(response ->> 'NextToken' ORDER BY page_no) IS NULL
)
SELECT account_id, dates[1] AS period, keys[1] AS service, sum(amounts[1]) AS amortized_cost,
       greatest(-amortized_cost, 0) AS refund, fetch_id
FROM cost_groups
WHERE layout = 'account' AND fetch_id IN (FROM complete)
  AND day(dates[1]) = 1 AND keys[1] IS NOT NULL AND amounts[1] IS NOT NULL
GROUP BY account_id, dates[1], keys[1], fetch_id
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, dates[1])

WITH pages AS (
    SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS response
    FROM cost_pages
), listed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, if(layout = 'dimension', json_extract(response, '$.DimensionValues[*]'),
                       json_extract(response, '$.Accounts[*]')) AS items
          FROM pages WHERE layout IN ('dimension', 'account_list'))
), entries AS (
    SELECT *, if(layout = 'dimension', item ->> 'Value', item ->> 'Id') AS id FROM listed
)
SELECT layout, id AS account_id,
       if(layout = 'dimension', coalesce(item ->> '$.Attributes.description', 'Account ' || id),
          coalesce(item ->> 'Name', id)) AS account_name,
       entries.account_id AS payer_id, fetch_id,
       min(fetched_at) OVER (PARTITION BY layout, id) AS first_seen
FROM entries
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layout, id
                           ORDER BY fetch_id DESC, page_no DESC, position DESC) = 1

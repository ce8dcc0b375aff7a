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
), listed AS (
    SELECT fetch_id, page_no, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(response, '$.DimensionValues[*]') AS items FROM pages)
    WHERE layout = 'dimension'
), names AS (
    SELECT item ->> 'Value' AS account_id,
           last(item ->> '$.Attributes.description' ORDER BY fetch_id, page_no, position) AS name
    FROM listed GROUP BY 1
)
SELECT fetch_id, account_id, coalesce(name, 'Account ' || account_id) AS account_name,
       dates[1] AS start_date, dates[2] AS end_date, keys[1] AS service,
       amounts[1] AS amortized_cost, amounts[2] AS unblended_cost, amounts[3] AS usage_quantity,
       greatest(-amounts[1], 0) AS refund
FROM cost_groups LEFT JOIN names USING (account_id)
WHERE layout = 'account'
  AND keys[1] IS NOT NULL AND list_count(dates) = 2 AND list_count(amounts) = 3

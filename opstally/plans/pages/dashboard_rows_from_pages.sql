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
), usable AS (
    SELECT fetch_id, dates[1] AS period, keys[2] AS account_id, keys[1] AS service,
           amounts[2] AS cost, entry ->> '$.Metrics.UnblendedCost.Unit' AS unit
    FROM cost_groups
    WHERE layout = 'service_account' AND len(keys) = 2 AND list_count(keys) = 2
      AND dates[1] IS NOT NULL AND amounts[2] IS NOT NULL
), placed AS (
    SELECT fetch_id, service,
           row_number() OVER (PARTITION BY fetch_id ORDER BY sum(cost) DESC, service) AS place
    FROM usable GROUP BY fetch_id, service
)
SELECT fetch_id, period, account_id, service,
       if(place <= 8 OR service ILIKE 'refund%', service, 'Other') AS category, cost, unit
FROM usable JOIN placed USING (fetch_id, service)

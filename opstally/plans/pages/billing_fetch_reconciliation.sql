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
), counted AS (
    SELECT account_id AS payer_id, dates[1] AS start_date, dates[2] AS end_date, keys[1] AS service,
           layout, fetch_id, amounts[2] AS cost
    FROM cost_groups
    WHERE len(keys) = CASE layout WHEN 'organization' THEN 1 WHEN 'service_account' THEN 2 END
      AND list_count(keys) = len(keys) AND list_count(dates) = 2 AND amounts[2] IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, dates, layout)
), sides AS (
    SELECT payer_id, start_date, end_date,
           max(fetch_id) FILTER (layout = 'organization') AS organization_fetch_id,
           max(fetch_id) FILTER (layout = 'service_account') AS accounts_fetch_id
    FROM counted GROUP BY ALL
), sums AS (
    SELECT payer_id, start_date, end_date, service, organization_fetch_id, accounts_fetch_id,
           coalesce(sum(cost) FILTER (layout = 'organization'), 0) AS organization_cost,
           coalesce(sum(cost) FILTER (layout = 'service_account'), 0) AS accounts_cost
    FROM counted JOIN sides USING (payer_id, start_date, end_date) GROUP BY ALL
)
SELECT *, organization_cost - accounts_cost AS difference,
       CASE WHEN organization_fetch_id IS NULL OR accounts_fetch_id IS NULL THEN 'unpaired'
            WHEN abs(difference) < 0.01 THEN 'agrees' ELSE 'differs' END AS status
FROM sums

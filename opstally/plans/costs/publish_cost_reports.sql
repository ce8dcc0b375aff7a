WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), published AS (
    SELECT account_id AS scope, 'details' AS table_name,
           coalesce(any_value(account_name), 'Account ' || account_id) AS account_name,
           count(DISTINCT (month, service)) AS row_count, sum(amortized_cost) AS amortized_total
    FROM lines LEFT JOIN (SELECT DISTINCT * FROM linked_accounts) USING (account_id)
    GROUP BY account_id
    UNION ALL
    SELECT 'organization_summary',
           unnest(['service_details', 'service_summary', 'monthly_breakdown']), NULL,
           unnest([count(DISTINCT (month, service)), count(DISTINCT service) + 1,
                   count(DISTINCT service)]),
           sum(amortized_cost)
    FROM lines
    HAVING count(*) > 0
)
SELECT scope, table_name, account_name,
       -- An id that cannot be one segment of a key is filed under its digest.
       'cost-reports/'
       || if(scope IN ('', '.', '..') OR contains(scope, '/'), '~' || sha1(scope), scope)
       || '/2025/04' AS key_prefix,
       row_count, amortized_total,
       key_prefix || '/' || table_name || '_2024-11-01_to_2025-05-01.parquet' AS location
FROM published

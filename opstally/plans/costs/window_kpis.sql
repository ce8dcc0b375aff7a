WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), scoped AS (
    SELECT account_id AS scope, * FROM lines
    UNION ALL
    SELECT 'organization_summary', * FROM lines
)
SELECT scope, sum(amortized_cost) AS total_cost, 6 AS months,
       total_cost::DOUBLE / 6 AS average_monthly_cost, count(DISTINCT service) AS service_count
FROM scoped
GROUP BY scope

WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), scoped AS (
    SELECT account_id AS scope, * FROM lines
    UNION ALL
    SELECT 'organization_summary', * FROM lines
), cells AS (
    SELECT scope, month, service, sum(amortized_cost) AS cost FROM scoped GROUP BY ALL
)
SELECT scope, month, sum(cost) FILTER (cost >= 0) AS charges,
       coalesce(sum(cost) FILTER (cost < 0), 0) AS refunds, charges + refunds AS net_cost
FROM cells
GROUP BY scope, month
HAVING charges IS NOT NULL

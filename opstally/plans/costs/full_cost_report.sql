WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), scoped AS (
    SELECT account_id AS scope, coalesce(account_name, 'Account ' || account_id) AS name, lines.*
    FROM lines LEFT JOIN (SELECT DISTINCT * FROM linked_accounts) USING (account_id)
    UNION ALL
    SELECT 'organization_summary', NULL, * FROM lines
)
SELECT scope, month, service, name AS account_name,
       sum(amortized_cost) AS amortized_cost, sum(unblended_cost) AS unblended_cost,
       coalesce(sum(usage_quantity), 0) AS usage_quantity,
       greatest(-sum(amortized_cost), 0) AS refund
FROM scoped
GROUP BY scope, month, service, name

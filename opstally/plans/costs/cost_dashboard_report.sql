WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), top AS (
    SELECT service FROM lines GROUP BY service ORDER BY sum(unblended_cost) DESC, service LIMIT 8
), bucketed AS (
    SELECT *, unblended_cost AS cost,
           CASE WHEN service IN (FROM top) OR starts_with(lower(service), 'refund')
                THEN service ELSE 'Other' END AS category
    FROM lines
)
SELECT account_id, period, service, category, sum(cost) AS cost, min(unit) AS unit,
       coalesce(any_value(account_name), account_id) AS account_name
FROM bucketed LEFT JOIN (SELECT DISTINCT * FROM linked_accounts) USING (account_id)
GROUP BY account_id, period, service, category

WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
)
SELECT account_id, period AS start_date, service,
       coalesce(any_value(account_name), 'Account ' || account_id) AS account_name,
       (period + INTERVAL 1 MONTH)::DATE AS end_date,
       sum(amortized_cost) AS amortized_cost, sum(unblended_cost) AS unblended_cost,
       coalesce(sum(usage_quantity), 0) AS usage_quantity,
       greatest(-sum(amortized_cost), 0) AS refund,
       '2025' AS report_year, '04' AS report_month, '2024-11-01_to_2025-05-01' AS report_window
FROM lines LEFT JOIN (SELECT DISTINCT * FROM linked_accounts) USING (account_id)
GROUP BY account_id, period, service

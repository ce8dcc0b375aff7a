WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
)
SELECT month, service, period AS start_date, (period + INTERVAL 1 MONTH)::DATE AS end_date,
       sum(amortized_cost) AS amortized_cost, sum(unblended_cost) AS unblended_cost,
       coalesce(sum(usage_quantity), 0) AS usage_quantity,
       greatest(-sum(amortized_cost), 0) AS refund
FROM lines
GROUP BY month, period, service

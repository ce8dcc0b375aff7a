WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT month, service, sum(amortized_cost) AS cost, sum(unblended_cost) AS unblended
    FROM lines GROUP BY ALL
)
SELECT service, coalesce(sum(cost) FILTER (cost >= 0), 0) AS charges,
       coalesce(sum(cost) FILTER (cost < 0), 0) AS credits, sum(unblended) AS net_unblended,
       service ILIKE 'refund%' AS refund_any_case, service LIKE 'Refund%' AS refund_exact,
       if(service LIKE 'Refund%', NULL, sum(unblended)) AS non_refund_unblended
FROM cells
GROUP BY service

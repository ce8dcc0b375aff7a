WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT month, service, sum(amortized_cost) AS amortized, sum(unblended_cost) AS unblended
    FROM lines GROUP BY ALL
), totals AS (
    SELECT coalesce(service, 'TOTAL') AS service, grouping(service) = 1 AS is_total,
           sum(amortized) AS amortized_cost, sum(greatest(-amortized, 0)) AS refund,
           sum(unblended) AS unblended_cost
    FROM cells GROUP BY ROLLUP (cells.service) HAVING count(*) > 0
)
SELECT row_number() OVER (ORDER BY is_total, amortized_cost DESC, service)::INT AS rank, *
FROM totals

WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT month, service, sum(amortized_cost) AS amount FROM lines GROUP BY ALL
), top AS (
    SELECT service FROM cells WHERE amount >= 0
    GROUP BY service ORDER BY sum(amount) DESC, service LIMIT 9
)
SELECT month, if(amount < 0, 'refund', 'charge') AS kind,
       CASE WHEN amount < 0 THEN 'Refunds/Credits'
            WHEN service IN (FROM top) THEN service ELSE 'Others' END AS category,
       sum(amount) AS cost
FROM cells
GROUP BY 1, 2, 3

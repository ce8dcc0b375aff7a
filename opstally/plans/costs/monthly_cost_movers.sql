WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT account_id, service, period, sum(amortized_cost) AS amount FROM lines GROUP BY ALL
), earlier AS (
    SELECT account_id, service, (period + INTERVAL 1 MONTH)::DATE AS period, amount AS before
    FROM cells
), changes AS (
    SELECT account_id, strftime(period, '%Y-%m') AS month, service, coalesce(amount, 0) AS cost,
           coalesce(before, 0) AS previous_cost, cost - previous_cost AS cost_change
    FROM cells FULL JOIN earlier USING (account_id, service, period)
)
SELECT account_id, month,
       row_number() OVER (PARTITION BY account_id, month
                          ORDER BY abs(cost_change) DESC, service)::INT AS rank,
       service, cost, previous_cost, cost_change
FROM changes
WHERE month BETWEEN '2024-12' AND '2025-04' AND cost_change != 0
QUALIFY rank <= 3

WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT account_id, month, service, sum(amortized_cost) AS amount
    FROM lines GROUP BY ALL HAVING amount >= 0
), services AS (
    SELECT account_id, service, sum(amount) AS total,
           if(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, service) <= 9,
              service, 'Others') AS category
    FROM cells GROUP BY account_id, service
), categories AS (
    SELECT account_id, category,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY category = 'Others', sum(total) DESC, category)::INT AS rank
    FROM services GROUP BY account_id, category
), segments AS (
    SELECT account_id, month, category, rank, coalesce(sum(amount), 0) AS cost
    FROM categories
    JOIN (SELECT DISTINCT account_id, month FROM cells) USING (account_id)
    LEFT JOIN (FROM cells JOIN services USING (account_id, service))
        USING (account_id, month, category)
    GROUP BY ALL
)
SELECT *, sum(cost) OVER (PARTITION BY account_id, month ORDER BY rank) - cost AS bottom,
       (2 * bottom + cost)::DOUBLE / 2 AS midpoint, cost > 50 AS labelled
FROM segments

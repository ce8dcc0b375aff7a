WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT 'organization_summary' AS scope, month, service, sum(amortized_cost) AS amount
    FROM lines GROUP BY ALL HAVING amount >= 0
), services AS (
    SELECT scope, service, sum(amount) AS total,
           if(row_number() OVER (ORDER BY total DESC, service) <= 9, service, 'Others') AS category
    FROM cells GROUP BY scope, service
), categories AS (
    SELECT scope, category,
           row_number() OVER (ORDER BY category = 'Others', sum(total) DESC, category)::INT AS rank
    FROM services GROUP BY scope, category
), segments AS (
    SELECT scope, month, category, rank, coalesce(sum(amount), 0) AS cost
    FROM categories
    JOIN (SELECT DISTINCT scope, month FROM cells) USING (scope)
    LEFT JOIN (FROM cells JOIN services USING (scope, service)) USING (scope, month, category)
    GROUP BY ALL
)
SELECT *, sum(cost) OVER (PARTITION BY month ORDER BY rank) - cost AS bottom,
       (2 * bottom + cost)::DOUBLE / 2 AS midpoint, cost > 50 AS labelled
FROM segments

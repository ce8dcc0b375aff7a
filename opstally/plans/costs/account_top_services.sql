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
), placed AS (
    SELECT account_id, category,
           row_number() OVER (PARTITION BY account_id ORDER BY sum(cost) DESC, category) AS place,
           if(place <= 8, category, 'Other') AS shown
    FROM bucketed GROUP BY account_id, category
), segments AS (
    SELECT account_id, month, shown AS category, min(least(place, 9))::INT AS rank,
           coalesce(sum(cost), 0) AS cost
    FROM placed
    JOIN (SELECT DISTINCT account_id, month FROM bucketed) USING (account_id)
    LEFT JOIN bucketed USING (account_id, month, category)
    GROUP BY account_id, month, shown
), tallest AS (
    SELECT account_id, max(bar) AS bar
    FROM (SELECT account_id, sum(cost) AS bar FROM bucketed GROUP BY account_id, month)
    GROUP BY account_id
)
SELECT segments.*, sum(cost) OVER (PARTITION BY account_id, month ORDER BY rank) - cost AS bottom,
       cost * 20 > bar AS above_5, cost * 10 > bar AS above_10
FROM segments JOIN tallest USING (account_id)

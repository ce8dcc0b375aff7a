WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), accounts AS (
    SELECT account_id, row_number() OVER (ORDER BY sum(unblended_cost) DESC, account_id) AS rank
    FROM lines GROUP BY account_id
), bars AS (
    SELECT month, sum(unblended_cost) AS bar FROM lines GROUP BY month
), segments AS (
    SELECT account_id, month, rank, coalesce(sum(unblended_cost), 0) AS cost,
           (SELECT max(bar) FROM bars) AS tallest
    FROM (SELECT *, unnest((SELECT list(month) FROM bars)) AS month FROM accounts)
    LEFT JOIN lines USING (account_id, month)
    GROUP BY account_id, month, rank
)
SELECT * EXCLUDE (tallest), sum(cost) OVER (PARTITION BY month ORDER BY rank) - cost AS bottom,
       (2 * bottom + cost)::DOUBLE / 2 AS midpoint,
       cost * 20 > tallest AS above_5, cost * 10 > tallest AS above_10,
       if(above_5, format('${:,}', trunc(cost)::BIGINT), NULL) AS label
FROM segments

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
), leaders AS (
    SELECT category, row_number() OVER (ORDER BY sum(cost) DESC, category)::INT AS rank,
           sum(cost) AS total_cost, replace(sum(cost)::VARCHAR, '.', '')::HUGEINT AS units
    FROM bucketed GROUP BY category QUALIFY rank <= 5
), shares AS (
    -- Half-to-even rounding of tenths of a percent, in integers.
    SELECT *, nullif(sum(units) OVER (), 0) AS subtotal, 1000 * abs(units) AS n, abs(subtotal) AS d,
           sign(units) * sign(subtotal) * ((2 * n + d - 1 + n // d % 2) // (2 * d)) AS tenths
    FROM leaders
)
SELECT category, rank, total_cost, (tenths::DECIMAL(36, 0) * 0.1)::DECIMAL(38, 1) AS share_percent
FROM shares

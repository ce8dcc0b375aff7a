-- Amounts are whole ten-billionths here, so that products and quotients are exact.
WITH cells AS (
    SELECT account_id, service, date_trunc('month', usage_date)::DATE AS period,
           sum(replace(amortized_cost::VARCHAR, '.', '')::HUGEINT) AS total,
           sum(replace(usage_quantity::VARCHAR, '.', '')::HUGEINT) AS quantity,
           sum(replace(amortized_cost::VARCHAR, '.', '')::HUGEINT)
               FILTER (usage_quantity IS NOT NULL) AS cost
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
    GROUP BY ALL
), pairs AS (
    SELECT account_id, period, coalesce(now.total, 0) - coalesce(past.total, 0) AS change,
           if(now.quantity > 0, now.cost, NULL) AS c, if(past.quantity > 0, past.cost, NULL) AS c0,
           if(c IS NULL, NULL, (now.quantity - past.quantity) * c0) AS product,
           sign(product) * ((2 * abs(product) + past.quantity) // (2 * past.quantity)) AS usage
    FROM cells AS now
    FULL JOIN (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM cells) AS past
        USING (account_id, service, period)
    WHERE period BETWEEN DATE '2024-12-01' AND DATE '2025-04-01'
), effects AS (
    SELECT account_id, strftime(period, '%Y-%m') AS month, sum(change) AS cost_change,
           coalesce(sum(usage), 0) AS usage_effect,
           coalesce(sum(c - c0 - usage), 0) AS rate_effect,
           coalesce(sum(c) FILTER (c0 IS NULL), 0) AS started_effect,
           coalesce(sum(-c0) FILTER (c IS NULL), 0) AS stopped_effect,
           cost_change - usage_effect - rate_effect - started_effect - stopped_effect AS other_effect
    FROM pairs
    GROUP BY account_id, period
)
SELECT account_id, month,
       (COLUMNS('_change|_effect')::DECIMAL(28, 0) * 0.0000000001)::DECIMAL(38, 10)
FROM effects

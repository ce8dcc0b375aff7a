WITH cells AS (
    SELECT scope, strftime(usage_date, '%Y-%m') AS month, service, sum(amortized_cost) AS amount
    FROM (SELECT *, unnest([account_id, 'organization_summary']) AS scope FROM cost_ledger)
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
    GROUP BY ALL
), months AS (
    SELECT scope, month, sum(amount) FILTER (amount >= 0) AS charges,
           sum(amount) FILTER (amount < 0) AS refunds, sum(amount) AS net
    FROM cells GROUP BY ALL HAVING charges IS NOT NULL
), services AS (
    SELECT scope, service, sum(amount) AS total,
           if(row_number() OVER (PARTITION BY scope ORDER BY total DESC, service) <= 9,
              service, 'Others') AS category
    FROM cells WHERE amount >= 0 GROUP BY scope, service
), categories AS (
    SELECT scope, category,
           row_number() OVER (PARTITION BY scope
                              ORDER BY category = 'Others', sum(total) DESC, category)::INT AS rank
    FROM services GROUP BY scope, category
), segments AS (
    SELECT scope, month, 'segment' AS kind, category, rank, coalesce(sum(amount), 0) AS cost
    FROM categories
    JOIN months USING (scope)
    LEFT JOIN (FROM cells JOIN services USING (scope, service) WHERE amount >= 0)
        USING (scope, month, category)
    GROUP BY ALL
), shown AS (
    SELECT *, sum(cost) OVER (PARTITION BY scope, month ORDER BY rank) - cost AS bottom,
           if(cost > 50, '$', NULL) AS opening
    FROM segments
    UNION ALL
    SELECT scope, month, 'refund', 'Refunds/Credits', NULL, refunds, NULL, '-$'
    FROM months WHERE refunds IS NOT NULL
    UNION ALL
    SELECT scope, month, 'total', 'Total', NULL, net, NULL,
           if(charges > 0, 'Total: $' || if(net < -0.005, '-', ''), NULL)
    FROM months
), rounded AS (
    -- Half to even: an exact half above an even number of cents goes down.
    SELECT *, round(abs(cost) * 100)::HUGEINT - (abs(cost) * 100 % 2 = 0.5)::INT AS cents FROM shown
)
SELECT * EXCLUDE (opening, cents),
       opening || format('{:,}.{:02d}', cents // 100, (cents % 100)::INT) AS label
FROM rounded

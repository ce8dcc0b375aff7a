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
), figures AS (
    SELECT account_id, sum(cost) AS total_cost, count(DISTINCT month) AS months,
           count(DISTINCT category) AS services
    FROM bucketed GROUP BY account_id
), cents AS (
    -- Half-to-even rounding in integers, of the total and of the total over the months.
    SELECT *, list_transform([1, greatest(months, 1)], lambda n:
               sign(total_cost) * ((units + n * 50000000 - 1 + units // (n * 100000000) % 2)
                                   // (n * 100000000))) AS cents
    FROM (SELECT *, replace(abs(total_cost)::VARCHAR, '.', '')::HUGEINT AS units FROM figures)
), texts AS (
    SELECT *, list_transform(cents, lambda c: format('${}{:,}.{:02d}', if(c < 0, '-', ''),
               (abs(c) // 100)::BIGINT, (abs(c) % 100)::INT)) AS texts
    FROM cents
)
SELECT account_id, unnest(['Total Cost', 'Monthly Average', 'Unique Services']) AS metric,
       unnest([1, 2, 3]) AS position, unnest(list_append(texts, services::VARCHAR)) AS value
FROM texts

WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), scoped AS (
    SELECT account_id AS scope, * FROM lines
    UNION ALL
    SELECT 'organization_summary', * FROM lines
), figures AS (
    SELECT scope, sum(amortized_cost) AS total_cost, 6::BIGINT AS months,
           count(DISTINCT service) AS services
    FROM scoped GROUP BY scope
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
SELECT scope, unnest(['Total Cost', 'Average Monthly Cost', 'Total Services']) AS metric,
       unnest([1, 2, 3]) AS position, unnest(list_append(texts, services::VARCHAR)) AS value
FROM texts

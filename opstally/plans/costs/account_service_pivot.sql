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
)
SELECT account_id, category,
       row_number() OVER (PARTITION BY account_id ORDER BY sum(cost) DESC, category)::INT AS rank,
       sum(cost) AS total,
       coalesce(sum(unblended_cost) FILTER (month = '2024-11'), 0) AS m_2024_11,
       coalesce(sum(unblended_cost) FILTER (month = '2024-12'), 0) AS m_2024_12,
       coalesce(sum(unblended_cost) FILTER (month = '2025-01'), 0) AS m_2025_01,
       coalesce(sum(unblended_cost) FILTER (month = '2025-02'), 0) AS m_2025_02,
       coalesce(sum(unblended_cost) FILTER (month = '2025-03'), 0) AS m_2025_03,
       coalesce(sum(unblended_cost) FILTER (month = '2025-04'), 0) AS m_2025_04
FROM bucketed
GROUP BY account_id, category

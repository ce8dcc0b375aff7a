WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
)
SELECT service,
       sum(amortized_cost) FILTER (month = '2024-11') AS m_2024_11,
       sum(amortized_cost) FILTER (month = '2024-12') AS m_2024_12,
       sum(amortized_cost) FILTER (month = '2025-01') AS m_2025_01,
       sum(amortized_cost) FILTER (month = '2025-02') AS m_2025_02,
       sum(amortized_cost) FILTER (month = '2025-03') AS m_2025_03,
       sum(amortized_cost) FILTER (month = '2025-04') AS m_2025_04
FROM lines
GROUP BY service

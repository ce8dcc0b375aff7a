WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
)
SELECT account_id, coalesce(any_value(account_name), account_id) AS account_name,
       row_number() OVER (ORDER BY sum(unblended_cost) DESC, account_id) AS rank,
       sum(unblended_cost) AS total,
       coalesce(sum(unblended_cost) FILTER (month = '2024-11'), 0) AS m_2024_11,
       coalesce(sum(unblended_cost) FILTER (month = '2024-12'), 0) AS m_2024_12,
       coalesce(sum(unblended_cost) FILTER (month = '2025-01'), 0) AS m_2025_01,
       coalesce(sum(unblended_cost) FILTER (month = '2025-02'), 0) AS m_2025_02,
       coalesce(sum(unblended_cost) FILTER (month = '2025-03'), 0) AS m_2025_03,
       coalesce(sum(unblended_cost) FILTER (month = '2025-04'), 0) AS m_2025_04
FROM lines LEFT JOIN (SELECT DISTINCT * FROM linked_accounts) USING (account_id)
GROUP BY account_id

WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
)
SELECT DISTINCT lines.account_id,
       coalesce(account_name, 'Account ' || lines.account_id) AS account_name,
       linked_accounts.account_id IS NOT NULL AS listed
FROM lines LEFT JOIN linked_accounts ON lines.account_id = linked_accounts.account_id

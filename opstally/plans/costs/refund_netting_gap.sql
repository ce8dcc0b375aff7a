WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), accounts AS (
    SELECT month, service, account_id, sum(amortized_cost) AS cost,
           sum(-amortized_cost) FILTER (amortized_cost < 0) AS credits
    FROM lines GROUP BY ALL
)
SELECT month, service, coalesce(sum(credits), 0) AS line_credits,
       coalesce(sum(-cost) FILTER (cost < 0), 0) AS account_refunds,
       count(*) FILTER (cost < 0) AS refunded_accounts, greatest(-sum(cost), 0) AS org_refund,
       account_refunds - org_refund AS hidden_refunds
FROM accounts
GROUP BY month, service

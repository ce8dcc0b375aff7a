SELECT strftime(usage_date, '%Y-%m') AS month, count(*) AS line_count,
       count(DISTINCT account_id) AS account_count, sum(amortized_cost) AS amortized_cost,
       sum(unblended_cost) AS unblended_cost, max(delivered_at) AS last_delivered_at
FROM cost_ledger
GROUP BY 1

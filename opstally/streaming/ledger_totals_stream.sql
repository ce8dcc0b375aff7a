SELECT account_id, strftime(usage_date, '%Y-%m') AS month, service,
       sum(amortized_cost) AS amortized_cost, sum(unblended_cost) AS unblended_cost,
       greatest(-sum(amortized_cost), 0) AS refund, count(*) AS line_count,
       max(delivered_at) AS last_delivered_at
FROM cost_ledger
GROUP BY 1, 2, 3

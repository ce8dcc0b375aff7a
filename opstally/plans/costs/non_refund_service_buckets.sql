WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), top AS (
    SELECT service FROM lines WHERE service NOT LIKE 'Refund%'
    GROUP BY service ORDER BY sum(unblended_cost) DESC, service LIMIT 8
)
SELECT account_id, period, service,
       if(service LIKE 'Refund%' OR service IN (FROM top), service, 'Other') AS category,
       sum(unblended_cost) AS cost
FROM lines
GROUP BY account_id, period, service

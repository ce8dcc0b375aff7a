WITH lines AS (
    SELECT *, delivered_at AT TIME ZONE 'UTC'
              > date_trunc('month', usage_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS late
    FROM cost_ledger
)
SELECT account_id, strftime(usage_date, '%Y-%m') AS month,
       coalesce(sum(amortized_cost) FILTER (NOT late), 0) AS reported_cost,
       sum(amortized_cost) FILTER (late) AS late_cost, count(*) FILTER (late) AS late_lines,
       reported_cost + late_cost AS final_cost, max(delivered_at) AS settled_at
FROM lines
GROUP BY 1, 2
HAVING late_lines > 0

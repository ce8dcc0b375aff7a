WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), cells AS (
    SELECT month, service, sum(amortized_cost) AS cost FROM lines GROUP BY ALL HAVING cost >= 0
), top AS (
    SELECT service, sum(cost) AS total FROM cells GROUP BY ALL ORDER BY total DESC, service LIMIT 9
), named AS (
    SELECT *, (SELECT coalesce(list(service ORDER BY total DESC, service), [])
               FROM top WHERE service != 'Others') AS names
    FROM cells
)
SELECT month, coalesce(array_to_string(names, '|'), '') AS legend,
       if(len(names) >= 1, coalesce(sum(cost) FILTER (service = names[1]), 0), NULL) AS cost_1,
       if(len(names) >= 2, coalesce(sum(cost) FILTER (service = names[2]), 0), NULL) AS cost_2,
       if(len(names) >= 3, coalesce(sum(cost) FILTER (service = names[3]), 0), NULL) AS cost_3,
       if(len(names) >= 4, coalesce(sum(cost) FILTER (service = names[4]), 0), NULL) AS cost_4,
       if(len(names) >= 5, coalesce(sum(cost) FILTER (service = names[5]), 0), NULL) AS cost_5,
       if(len(names) >= 6, coalesce(sum(cost) FILTER (service = names[6]), 0), NULL) AS cost_6,
       if(len(names) >= 7, coalesce(sum(cost) FILTER (service = names[7]), 0), NULL) AS cost_7,
       if(len(names) >= 8, coalesce(sum(cost) FILTER (service = names[8]), 0), NULL) AS cost_8,
       if(len(names) >= 9, coalesce(sum(cost) FILTER (service = names[9]), 0), NULL) AS cost_9,
       coalesce(sum(cost) FILTER (NOT list_contains(names, service)), 0) AS others
FROM named
GROUP BY month, names

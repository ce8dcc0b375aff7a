WITH lines AS (
    SELECT *, date_trunc('month', usage_date)::DATE AS period,
           strftime(usage_date, '%Y-%m') AS month
    FROM cost_ledger
    WHERE usage_date >= DATE '2024-11-01' AND usage_date < DATE '2025-05-01'
), instances AS (
    SELECT unnest(instances, max_depth := 2) FROM resource_inventory WHERE kind = 'reservation'
), projects AS (
    SELECT instance_id AS resource_id, min(tag.tag_value) AS tagged
    FROM (SELECT instance_id, unnest(tags) AS tag FROM instances)
    WHERE tag.tag_key = 'Project' AND tag.tag_value != ''
    GROUP BY instance_id
)
SELECT month,
       CASE WHEN tagged IS NOT NULL THEN 'tagged'
            WHEN resource_id IN (SELECT instance_id FROM instances) THEN 'untagged'
            ELSE 'no_instance' END AS allocation,
       coalesce(tagged, '') AS project, sum(amortized_cost) AS amortized_cost,
       count(*) AS line_count
FROM lines LEFT JOIN projects USING (resource_id)
GROUP BY 1, 2, 3

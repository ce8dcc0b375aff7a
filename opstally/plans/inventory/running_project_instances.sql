WITH instances AS (
    SELECT account_id, region_name, unnest(instances, max_depth := 2)
    FROM resource_inventory WHERE kind = 'reservation'
)
SELECT DISTINCT tag.tag_value AS project, account_id, region_name, instance_id, private_ip
FROM (SELECT *, unnest(tags) AS tag FROM instances)
WHERE state = 'running' AND instance_id IS NOT NULL
  AND tag.tag_key = 'Project' AND tag.tag_value != ''

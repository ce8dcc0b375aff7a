WITH RECURSIVE security_groups AS (
    SELECT resource_id AS group_id, ingress FROM resource_inventory WHERE kind = 'security_group'
), rules AS (
    SELECT group_id, unnest(ingress, recursive := true) FROM security_groups
), reached(group_id, hops, entry_group) USING KEY (group_id) AS (
    SELECT DISTINCT group_id, 0, group_id FROM rules WHERE cidr = '0.0.0.0/0'
    UNION ALL
    SELECT rules.group_id, min(hops) + 1, min(entry_group)
    FROM reached JOIN rules ON source_group = reached.group_id
    WHERE rules.group_id NOT IN (SELECT group_id FROM recurring.reached)
    GROUP BY rules.group_id
)
SELECT group_id, hops IS NOT NULL AS exposed, hops, entry_group
FROM security_groups LEFT JOIN reached USING (group_id)

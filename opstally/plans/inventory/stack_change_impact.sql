WITH RECURSIVE edges AS (
    SELECT DISTINCT giver, taker
    FROM (SELECT stack_id AS taker, account_id, region_name,
                 unnest(parameters).parameter_value AS value FROM stack_inventory)
    JOIN (SELECT stack_id AS giver, account_id, region_name,
                 unnest(outputs).output_value AS value FROM stack_inventory)
        USING (account_id, region_name, value)
    WHERE value != '' AND taker != giver
), levels(stack_id, hops, frontier, seen) AS (
    SELECT stack_id, 0, [stack_id], [stack_id] FROM stack_inventory
    UNION ALL
    SELECT stack_id, hops + 1, list(DISTINCT taker), any_value(seen) || list(DISTINCT taker)
    FROM (SELECT *, unnest(frontier) AS giver FROM levels) JOIN edges USING (giver)
    WHERE NOT list_contains(seen, taker)
    GROUP BY stack_id, hops
), distances AS (
    SELECT stack_id, hops, unnest(frontier) AS reached FROM levels
)
SELECT stack_id, stack_name, count(*) FILTER (hops = 1) AS direct_dependents,
       count(*) - 1 AS affected_stacks, max(hops) AS max_hops, count(giver) > 0 AS on_cycle
FROM stack_inventory JOIN distances USING (stack_id)
LEFT JOIN edges ON giver = reached AND taker = stack_id
GROUP BY stack_id, stack_name

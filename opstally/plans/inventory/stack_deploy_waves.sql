WITH RECURSIVE edges AS (
    SELECT DISTINCT taker, giver
    FROM (SELECT stack_id AS taker, account_id, region_name,
                 unnest(parameters).parameter_value AS value FROM stack_inventory)
    JOIN (SELECT stack_id AS giver, account_id, region_name,
                 unnest(outputs).output_value AS value FROM stack_inventory)
        USING (account_id, region_name, value)
    WHERE value != '' AND taker != giver
), ancestors AS (
    FROM edges
    UNION
    SELECT ancestors.taker, edges.giver FROM ancestors JOIN edges ON edges.taker = ancestors.giver
), stuck AS (
    SELECT taker FROM ancestors WHERE giver IN (SELECT taker FROM ancestors WHERE taker = giver)
), walks AS (
    SELECT stack_id, 0 AS steps FROM stack_inventory WHERE stack_id NOT IN (FROM stuck)
    UNION
    SELECT taker, steps + 1 FROM walks JOIN edges ON giver = stack_id
    WHERE taker NOT IN (FROM stuck)
)
SELECT stack_id, stack_name, (SELECT count(*) FROM edges WHERE taker = stack_id) AS dependencies,
       max(steps) AS wave, wave IS NULL AS blocked
FROM stack_inventory LEFT JOIN walks USING (stack_id)
GROUP BY stack_id, stack_name

WITH wanted AS (
    SELECT stack_id, unnest(['HttpsSGId', 'WebSGId', 'DatabaseSGId']) AS output_key, stack_name
    FROM stack_inventory
), found AS (
    SELECT stack_id, output_key, arg_min(output_value, position) AS output_value
    FROM (SELECT stack_id, generate_subscripts(outputs, 1) AS position,
                 unnest(outputs, recursive := true) FROM stack_inventory)
    WHERE output_value != ''
    GROUP BY stack_id, output_key
)
SELECT wanted.*, output_value, output_value IS NULL AS missing
FROM wanted LEFT JOIN found USING (stack_id, output_key)

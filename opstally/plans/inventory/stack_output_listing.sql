SELECT stack_id, generate_subscripts(outputs, 1)::INT AS position, account_id, region_name,
       stack_name, unnest(outputs, recursive := true)
FROM stack_inventory

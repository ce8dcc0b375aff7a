SELECT stack_id, account_id, region_name, stack_name
FROM stack_inventory
WHERE list_contains(tags, {'tag_key': 'Environment', 'tag_value': 'Production'})

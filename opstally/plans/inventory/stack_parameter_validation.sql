WITH declared AS (
    SELECT stack_id, rule_id, parameters, unnest(limits)
    FROM stack_inventory JOIN config_rules ON kind = 'limits' AND rule_set = template
), filled AS (
    SELECT *, list_filter(parameters, lambda p: p.parameter_key = parameter_key
                          AND p.parameter_value IS NOT NULL)[-1].parameter_value AS given,
           coalesce(given, default_value) AS value
    FROM declared
)
SELECT stack_id, rule_id, parameter_key, value, given IS NULL AND value IS NOT NULL AS defaulted,
       if(value IS NULL, 'missing', concat_ws(',',
           if(len(allowed) > 0 AND NOT list_contains(allowed, value), 'allowed', NULL),
           if(length(value) < min_length OR length(value) > max_length, 'length', NULL),
           if((min_value IS NOT NULL OR max_value IS NOT NULL)
              AND (NOT regexp_full_match(value, '-?\d+(\.\d+)?')
                   OR try_cast(value AS DOUBLE) < min_value
                   OR try_cast(value AS DOUBLE) > max_value), 'range', NULL),
           if(pattern IS NOT NULL AND try(regexp_full_match(value, pattern)) IS NOT TRUE,
              'pattern', NULL))) AS breaches
FROM filled

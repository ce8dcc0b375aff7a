WITH lists AS (
    SELECT rule_set AS origin, row_number() OVER (ORDER BY rule_id)::INT AS list_no,
           list_filter(services, lambda s: s IS NOT NULL) AS names
    FROM config_rules
    WHERE kind = 'services'
), entries AS (
    SELECT unnest(names) AS service, origin, list_no, generate_subscripts(names, 1)::INT AS pos
    FROM lists
), catalogue AS (
    SELECT row_number() OVER (ORDER BY list_no, pos)::INT AS position, * FROM entries
)
SELECT service, arg_max(origin, position) AS origin, count(*) AS mentions
FROM catalogue
GROUP BY service

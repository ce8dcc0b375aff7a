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
), targets AS (
    SELECT request_id, requested_at, unnest(deploy),
           unnest(regexp_extract(deploy.target, '(?s)^([^-]+)-([^-]+)-([^-]+)-([^-]+)-(.+)$',
                                 ['product', 'project', 'domain', 'environment', 'node']))
    FROM job_requests
    WHERE kind = 'deploy' AND deploy.service != ''
      AND regexp_full_match(deploy.target, '(?s)([^-]+-){4}.+')
), steps AS (
    SELECT 1 AS position, * FROM targets WHERE service != 'all'
    UNION ALL
    SELECT position, targets.* REPLACE (catalogue.service AS service)
    FROM targets JOIN catalogue ON targets.service = 'all'
)
SELECT request_id, position, service, product, project, domain, environment, node,
       coalesce(nullif(git_ref, ''), 'latest') AS git_ref,
       CASE WHEN docker_tag != '' THEN docker_tag
            WHEN regexp_full_match(git_ref, '[0-9a-f]{40}') THEN left(git_ref, 8)
            WHEN git_ref != '' THEN git_ref ELSE 'latest' END AS docker_tag,
       coalesce(nullif(profile, ''), 'default') AS profile,
       service || if(service LIKE '%-core', '-template.yaml', '.yaml') AS template_name,
       service || '-' || environment || '-stack' AS stack_name
FROM steps

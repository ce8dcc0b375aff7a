WITH targets AS (
    SELECT request_id, requested_at, unnest(deploy),
           unnest(regexp_extract(deploy.target, '(?s)^([^-]+)-([^-]+)-([^-]+)-([^-]+)-(.+)$',
                                 ['product', 'project', 'domain', 'environment', 'node']))
    FROM job_requests
    WHERE kind = 'deploy' AND deploy.service != ''
      AND regexp_full_match(deploy.target, '(?s)([^-]+-){4}.+')
), deployed AS (
    SELECT request_id, requested_at, target, coalesce(nullif(profile, ''), 'default') AS profile,
           unnest(if(service = 'all',
                     (SELECT list_distinct(flatten(list(services)))
                      FROM config_rules WHERE kind = 'services'),
                     [service])) || '-' || environment || '-stack' AS stack_name,
           [target, coalesce(docker_tag, ''), coalesce(git_ref, '')] AS arguments
    FROM targets
), compared AS (
    SELECT *, arguments != lag(arguments) OVER (PARTITION BY profile, stack_name
                                                ORDER BY requested_at, request_id) AS changed
    FROM deployed
)
SELECT profile, stack_name, last(request_id ORDER BY requested_at, request_id) AS request_id,
       min(requested_at) AS created_at, max(requested_at) AS deployed_at,
       last(target ORDER BY requested_at, request_id) AS target, count(*) AS deployments,
       count(*) FILTER (changed) AS changes
FROM compared
GROUP BY profile, stack_name

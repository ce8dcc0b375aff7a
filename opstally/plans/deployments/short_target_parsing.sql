WITH requests AS (
    SELECT request_id, unnest(deploy) FROM job_requests WHERE kind = 'deploy'
), parsed AS (
    SELECT request_id,
           unnest(regexp_extract(target, '(?s)^([^-]+)-([^-]+)-(.+)$',
                                 ['domain', 'environment', 'node'])),
           coalesce(nullif(docker_tag, ''), nullif(git_ref, ''), 'latest') AS tag,
           coalesce(nullif(docker_tag, ''), nullif(git_ref[:8], ''), 'latest') AS short_tag
    FROM requests
    WHERE service != '' AND regexp_full_match(target, '(?s)([^-]+-){2}.+')
)
SELECT request_id,
       CASE WHEN node IS NOT NULL THEN 'ok' WHEN target != '' AND service != '' THEN 'bad_target'
            ELSE 'missing_argument' END AS status,
       domain, environment, node, tag, short_tag
FROM requests LEFT JOIN parsed USING (request_id)

WITH targets AS (
    SELECT request_id, requested_at, unnest(deploy),
           unnest(regexp_extract(deploy.target, '(?s)^([^-]+)-([^-]+)-([^-]+)-([^-]+)-(.+)$',
                                 ['product', 'project', 'domain', 'environment', 'node']))
    FROM job_requests
    WHERE kind = 'deploy' AND deploy.service != ''
      AND regexp_full_match(deploy.target, '(?s)([^-]+-){4}.+')
), images AS (
    SELECT resource_id, image.repository, image.tag,
           if(image.tag != '',
              row_number() OVER (
                  PARTITION BY account_id, region_name, image.repository, image.tag != ''
                  ORDER BY created_at DESC, resource_id),
              NULL)::INT AS rank
    FROM resource_inventory
    WHERE kind = 'image'
), wanted AS (
    SELECT request_id, project,
           CASE WHEN docker_tag != '' THEN docker_tag
                WHEN regexp_full_match(git_ref, '[0-9a-f]{40}') THEN left(git_ref, 8)
                WHEN git_ref != '' THEN git_ref ELSE 'latest' END AS image_tag
    FROM targets
)
SELECT request_id, project, image_tag, count(resource_id) AS image_count,
       CASE WHEN image_count = 0 THEN 'missing'
            WHEN min(rank) <= 10 THEN 'available' ELSE 'expiring' END AS status
FROM wanted LEFT JOIN images ON repository = project AND tag = image_tag
GROUP BY request_id, project, image_tag

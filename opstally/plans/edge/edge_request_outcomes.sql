WITH requests AS (
    SELECT DISTINCT *, list_filter(string_split(path, '/'), lambda s: s != '') AS segments
    FROM edge_requests
), winners AS (
    SELECT request_id, rule_id, route.target
    FROM requests JOIN config_rules ON kind = 'route' AND rule_set = site
    WHERE route.priority IS NOT NULL AND route.target IS NOT NULL
      AND path LIKE translate(regexp_replace(route.pattern, '[!%_]', '!\0', 'g'), '*?', '%_')
          ESCAPE '!'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY route.priority, rule_id) = 1
), routed AS (
    FROM requests LEFT JOIN winners USING (request_id) WHERE path IS NOT NULL
), keyed AS (
    SELECT *, if(len(segments) >= 3 AND segments[1] = 'pki',
                 'root-folder/pki/' || segments[2] || '/' || segments[3], NULL) AS object_key
    FROM routed WHERE site IS NOT NULL
)
SELECT site, (ts AT TIME ZONE 'UTC')::DATE AS request_date,
       CASE WHEN target IS NULL THEN 'no_route' WHEN target != 'file-reader' THEN 'forwarded'
            WHEN object_key IS NULL THEN 'bad_path' WHEN content IS NULL THEN 'not_found'
            ELSE 'served' END AS outcome,
       count(*) AS requests, count(DISTINCT source_ip) AS clients,
       coalesce(sum(octet_length(content)) FILTER (target = 'file-reader'), 0)::BIGINT
           AS bytes_served
FROM keyed LEFT JOIN (FROM stored_objects WHERE bucket = 'pki-files') USING (object_key)
GROUP BY 1, 2, 3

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
)
SELECT request_id, site, rule_id, target, if(rule_id IS NULL, 404, NULL) AS default_status
FROM routed

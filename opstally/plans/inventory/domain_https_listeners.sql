WITH serving AS (
    SELECT *, unnest(tags) AS tag,
           [one.listener_id FOR one IN listeners
            IF one.protocol = 'HTTPS' AND one.listener_id IS NOT NULL] AS ids
    FROM resource_inventory WHERE kind = 'balancer'
)
SELECT account_id, region_name, tag.tag_value AS domain, resource_id AS balancer_id,
       if(len(ids) > 0, array_to_string(ids, ','), NULL) AS listener_ids,
       if(len(ids) > 0, 'ok', 'no_https_listener') AS status
FROM serving
WHERE tag.tag_key = 'Domain_name' AND tag.tag_value != ''
QUALIFY row_number() OVER (PARTITION BY account_id, region_name, tag.tag_value
                           ORDER BY list_pos, resource_id) = 1

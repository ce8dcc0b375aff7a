WITH events AS (
    SELECT DISTINCT * FROM socket_events
), connections AS (
    SELECT server, socket_id, min(ts) FILTER (kind = 'connect') AS started_at,
           min(ts) FILTER (kind = 'disconnect') AS ended_at
    FROM events
    GROUP BY server, socket_id
    HAVING started_at IS NOT NULL
), objects AS (
    SELECT *,
           (SELECT map_from_entries(list((key, value))) FROM (
                SELECT key, arg_max_null(value, id) AS value
                FROM json_each(if(json_valid(payload), payload, NULL))
                WHERE key IN ('text', 'user') GROUP BY key)) AS fields
    FROM events
    WHERE kind = 'message' AND json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT'
), chat AS (
    SELECT *, fields['text'] ->> '$' AS text,
           if(fields['user']::VARCHAR NOT IN ('null', 'false', '""')
              AND try_cast(fields['user']::VARCHAR AS DOUBLE) IS DISTINCT FROM 0,
              fields['user'] ->> '$', 'Anonymous') AS user_name
    FROM objects
)
SELECT event_id, connections.socket_id AS recipient, server, 'user' AS message_type, text,
       user_name, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS sent_at
FROM chat JOIN connections USING (server)
WHERE started_at <= ts AND ts < coalesce(ended_at, 'infinity')
UNION ALL
SELECT event_id, socket_id, server, 'system',
       'Welcome to ' || server || '! Connected via ' || coalesce(transport, 'unknown'), NULL,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')
FROM events
WHERE kind = 'connect'

WITH objects AS (
    SELECT *,
           (SELECT map_from_entries(list((key, value))) FROM (
                SELECT key, arg_max_null(value, id) AS value
                FROM json_each(if(json_valid(payload), payload, NULL))
                WHERE key IN ('text', 'user') GROUP BY key)) AS fields
    FROM socket_events
    WHERE kind = 'message' AND json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT'
), chat AS (
    SELECT *, fields['text'] ->> '$' AS text,
           if(fields['user']::VARCHAR NOT IN ('null', 'false', '""')
              AND try_cast(fields['user']::VARCHAR AS DOUBLE) IS DISTINCT FROM 0,
              fields['user'] ->> '$', 'Anonymous') AS user_name
    FROM objects
)
SELECT event_id, server, socket_id, 'user' AS message_type, text, user_name,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS sent_at
FROM chat

WITH events AS (
    SELECT DISTINCT * FROM socket_events
), connections AS (
    SELECT server, socket_id, min(ts) FILTER (kind = 'connect') AS started_at,
           min(ts) FILTER (kind = 'disconnect') AS ended_at
    FROM events
    GROUP BY server, socket_id
    HAVING started_at IS NOT NULL
)
SELECT event_id, events.server, ts, count(connections.socket_id) AS recipients,
       coalesce(bool_or(connections.socket_id = events.socket_id), false) AS sender_open
FROM (FROM events WHERE kind = 'message') events
LEFT JOIN connections ON connections.server = events.server
                     AND started_at <= ts AND ts < coalesce(ended_at, 'infinity')
GROUP BY event_id, events.server, ts

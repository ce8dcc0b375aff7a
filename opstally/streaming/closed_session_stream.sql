WITH events AS (
    SELECT DISTINCT * FROM socket_events
), connections AS (
    SELECT server, socket_id, min(ts) FILTER (kind = 'connect') AS started_at,
           min(ts) FILTER (kind = 'disconnect') AS ended_at
    FROM events
    GROUP BY server, socket_id
    HAVING started_at IS NOT NULL
)
SELECT server, socket_id, started_at, ended_at,
       first(reason ORDER BY ts, event_id) FILTER (kind = 'disconnect') AS reason,
       count(*) FILTER (kind = 'message' AND ts BETWEEN started_at AND ended_at) AS message_count
FROM connections JOIN events USING (server, socket_id)
WHERE ended_at IS NOT NULL
GROUP BY server, socket_id, started_at, ended_at

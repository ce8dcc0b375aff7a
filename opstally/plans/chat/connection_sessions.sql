WITH events AS (
    SELECT DISTINCT * FROM socket_events
)
SELECT server, socket_id, min(ts) FILTER (kind = 'connect') AS started_at,
       min(ts) FILTER (kind = 'disconnect') AS ended_at,
       first(transport ORDER BY ts, event_id) FILTER (kind = 'connect') AS transport,
       first(reason ORDER BY ts, event_id) FILTER (kind = 'disconnect') AS reason,
       count(*) FILTER (kind = 'message') AS message_count,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_micros
FROM events
GROUP BY server, socket_id

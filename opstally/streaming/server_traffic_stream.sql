WITH events AS (
    SELECT DISTINCT * FROM socket_events
)
SELECT server, time_bucket(INTERVAL 5 MINUTE, ts, 'UTC') AS window_start,
       count(*) FILTER (kind = 'connect') AS connects,
       count(*) FILTER (kind = 'message') AS messages,
       count(*) FILTER (kind = 'disconnect') AS disconnects,
       coalesce(sum(strlen(payload)) FILTER (kind = 'message'), 0)::BIGINT AS payload_bytes
FROM events
GROUP BY 1, 2

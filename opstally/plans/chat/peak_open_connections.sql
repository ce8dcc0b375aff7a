WITH events AS (
    SELECT DISTINCT * FROM socket_events
), connections AS (
    SELECT server, socket_id, min(ts) FILTER (kind = 'connect') AS started_at,
           min(ts) FILTER (kind = 'disconnect') AS ended_at
    FROM events
    GROUP BY server, socket_id
    HAVING started_at IS NOT NULL
), crowds AS (
    SELECT *, (SELECT count(*) FROM connections other
               WHERE other.server = own.server AND other.started_at <= own.started_at
                 AND own.started_at < coalesce(other.ended_at, 'infinity')) AS crowd
    FROM connections own
)
SELECT server, count(*) AS connections, count(*) FILTER (ended_at IS NULL) AS still_open,
       max(crowd) AS peak_open,
       first(started_at ORDER BY crowd DESC, started_at) FILTER (crowd > 0) AS peak_at
FROM crowds
GROUP BY server

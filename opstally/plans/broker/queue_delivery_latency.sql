WITH firsts AS (
    SELECT destination, ts, if(json_valid(body), body, NULL) AS document
    FROM queue_messages
    QUALIFY row_number() OVER (PARTITION BY destination, message_id ORDER BY ts, body NULLS LAST) = 1
), stamps AS (
    SELECT *, (SELECT arg_max_null(value, id) FROM json_each(document)
               WHERE key = 'timestamp') ->> '$' AS stamp
    FROM firsts
), delays AS (
    SELECT destination, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start,
           try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%gZ') AS produced,
           if(strftime(produced, '%Y-%m-%dT%H:%M:%S.%gZ') = stamp AND year(produced) > 0,
              epoch_us(ts) - epoch_us(produced), NULL) AS delay
    FROM stamps
), hours AS (
    SELECT destination, hour_start, count(*) AS messages, count(delay) AS stamped,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS sorted
    FROM delays
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[(stamped + 1) // 2] AS p50_micros,
       sorted[(99 * stamped + 99) // 100] AS p99_micros, sorted[stamped] AS max_micros
FROM hours

SELECT destination, message_id, min(ts) AS first_delivered_at, max(ts) AS last_delivered_at,
       count(DISTINCT ts) AS deliveries,
       bool_or(list_contains(headers, {'header_key': 'redelivered', 'header_value': 'true'})
               IS TRUE) AS redelivered,
       first(body ORDER BY ts, body NULLS LAST) AS body
FROM queue_messages
GROUP BY destination, message_id

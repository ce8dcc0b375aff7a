SELECT message_id, ts, if(length(body) > 0, 'received', 'empty') AS status, nullif(body, '') AS body
FROM queue_messages
WHERE destination = '/queue/websocket'

SELECT message_id, '/queue/notifications' AS destination, 'true' AS persistent,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS sent_at,
       'notification' AS message_type, 'node-producer' AS sender, body AS text,
       json_object('type', message_type, 'from', sender, 'timestamp', sent_at,
                   'text', body)::VARCHAR AS envelope
FROM queue_messages
WHERE queue_messages.destination = '/queue/outbox'

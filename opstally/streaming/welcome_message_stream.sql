SELECT DISTINCT event_id, server, socket_id AS recipient, 'system' AS message_type,
       'Welcome to ' || server || '! Connected via ' || coalesce(transport, 'unknown') AS text,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS sent_at
FROM socket_events
WHERE kind = 'connect'

SELECT message_id, id, updated, status, event_type, severity, publish_time FROM incidents WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated, status, event_type, severity ORDER BY publish_time, message_id) = 1

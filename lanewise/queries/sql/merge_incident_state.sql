-- uses: iso_times
SELECT id, message_id, status, event_type, severity, headline, make_timestamp(t * 1000000) AS updated_at,
       min(publish_time) OVER (PARTITION BY id) AS first_seen, max(publish_time) OVER (PARTITION BY id) AS last_seen
FROM incidents LEFT JOIN iso_times ON updated = text WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t DESC NULLS LAST, publish_time DESC, message_id DESC) = 1

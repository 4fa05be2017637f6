-- uses: timed_incidents
SELECT * FROM timed_incidents WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time, message_id) = 1 AND located AND t IS NOT NULL

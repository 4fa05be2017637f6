-- uses: timed_incidents, nearby
WITH active AS (
    SELECT latitude, longitude, severity, min(publish_time) OVER (PARTITION BY id) // 3600000000 AS first_hour,
           publish_time // 3600000000 AS last_hour
    FROM timed_incidents WHERE id IS NOT NULL AND status = 'ACTIVE' AND located
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT segment_id, make_timestamp(hour_no * 3600000000) AS hour_start, count(*) AS n_active,
       count(*) FILTER (severity IN ('Major', 'Severe')) AS n_serious, min(miles) AS nearest_miles
FROM (SELECT *, unnest(generate_series(first_hour, last_hour)) AS hour_no FROM active
      JOIN nearby USING (latitude, longitude))
GROUP BY ALL

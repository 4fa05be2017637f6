-- uses: speeds
SELECT segment_id, timestamp // 3600 * 3600 AS hour_start, count(*) AS n,
       arg_min(speed, timestamp) AS first_speed, arg_max(speed, timestamp) AS last_speed,
       min(speed) AS min_speed, first(timestamp ORDER BY speed, timestamp) AS min_at,
       max(speed) AS max_speed, first(timestamp ORDER BY speed DESC, timestamp) AS max_at
FROM speeds GROUP BY ALL

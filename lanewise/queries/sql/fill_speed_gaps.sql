-- uses: timed_readings
WITH slots AS (
    SELECT station_id, slot AS t, max(average_speed) AS speed,
           lead(slot) OVER in_order AS next_t, lead(max(average_speed)) OVER in_order AS next_speed
    FROM timed_readings WHERE station_id IS NOT NULL AND slot IS NOT NULL AND average_speed > 0 AND average_speed < 100
    GROUP BY station_id, slot WINDOW in_order AS (PARTITION BY station_id ORDER BY slot)
)
SELECT station_id, make_timestamp(t * 1000000) AS slot, speed, false AS filled FROM slots
UNION ALL
SELECT station_id, make_timestamp(gap * 1000000), speed + (next_speed - speed) * (gap - t) / (next_t - t), true
FROM (SELECT *, unnest(range(t + 300, next_t, 300)) AS gap FROM slots WHERE next_t - t <= 3600)

-- uses: timed_readings
WITH hours AS (
    SELECT station_id, slot, min(wall)::DATE AS day, lead(slot, 11) OVER next_twelve AS last_slot,
           sum(max(total_flow)) OVER next_twelve AS vehicles, max(max(total_flow)) OVER next_twelve AS peak
    FROM timed_readings WHERE station_id IS NOT NULL AND t IS NOT NULL AND total_flow >= 0 GROUP BY station_id, slot
    WINDOW next_twelve AS (PARTITION BY station_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING)
)
SELECT station_id, day, make_timestamp(slot * 1000000) AS hour_start, vehicles::BIGINT AS vehicles,
       vehicles / (12 * nullif(peak, 0)) AS peak_factor
FROM hours WHERE last_slot = slot + 3300
QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY vehicles DESC, slot) = 1

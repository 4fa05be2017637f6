-- uses: timed_readings
WITH slots AS (
    SELECT * FROM timed_readings WHERE station_id IS NOT NULL AND t IS NOT NULL AND average_speed > 0 AND total_flow > 0
    QUALIFY row_number() OVER (PARTITION BY station_id, slot ORDER BY average_speed DESC, total_flow DESC) = 1
)
SELECT station_id, make_timestamp(min(slot) * 1000000) AS first_slot, make_timestamp(max(slot) * 1000000) AS last_slot,
       count(*) AS n_slots, average_speed, total_flow
FROM (SELECT *, slot - 300 * row_number()
      OVER (PARTITION BY station_id, average_speed, total_flow ORDER BY slot) AS run FROM slots)
GROUP BY station_id, average_speed, total_flow, run HAVING count(*) >= 12

-- uses: timed_readings
WITH kept AS (
    SELECT *, wall::DATE AS day, total_flow * station_length AS miles FROM timed_readings
    WHERE t IS NOT NULL AND lane_type = 'ML' AND station_id IS NOT NULL AND district IS NOT NULL AND freeway IS NOT NULL
      AND direction IS NOT NULL AND station_length > 0 AND total_flow > 0 AND average_speed > 0
    QUALIFY row_number() OVER (PARTITION BY station_id, slot
        ORDER BY (t, total_flow, average_speed, station_length, district, freeway, direction) DESC) = 1
)
SELECT day, CASE grouping(district, freeway, direction) WHEN 0 THEN 'direction' WHEN 1 THEN 'freeway'
                 WHEN 3 THEN 'district' ELSE 'network' END AS level,
       district, freeway, direction, count(*) AS n_readings, sum(miles) AS vehicle_miles,
       sum(miles / average_speed) AS vehicle_hours,
       sum(if(average_speed < 60, miles / average_speed - miles / 60, 0)) AS delay_hours
FROM kept GROUP BY day, ROLLUP (district, freeway, direction)

-- uses: timed_readings
SELECT station_id, count(*) AS n, regr_intercept(speed, occupancy) AS free_flow_speed,
       regr_slope(speed, occupancy) AS slope,
       corr(speed, occupancy) ^ 2 AS r2
FROM (SELECT DISTINCT station_id, t, average_occupancy AS occupancy, average_speed AS speed FROM timed_readings)
WHERE station_id IS NOT NULL AND t IS NOT NULL AND occupancy > 0 AND occupancy <= 1 AND speed > 0 AND speed < 100
GROUP BY station_id HAVING n >= 30 AND count(DISTINCT occupancy) > 1 AND count(DISTINCT speed) > 1

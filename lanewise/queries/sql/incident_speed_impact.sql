-- uses: first_reports, nearby, timed_readings, stations
WITH nearest AS (
    SELECT id, event_type, severity, segment_id, miles, t AS created FROM first_reports
    JOIN nearby USING (latitude, longitude)
    WHERE miles <= 2 QUALIFY row_number() OVER (PARTITION BY id ORDER BY miles, segment_id) = 1
), observed AS (
    SELECT DISTINCT segment_id AS observed_on, station_id, t, average_speed FROM timed_readings
    JOIN stations USING (station_id)
    WHERE average_speed > 0 AND average_speed < 100
)
SELECT id, event_type, severity, segment_id, miles,
       count(*) FILTER (t < created) AS n_before, avg(average_speed) FILTER (t < created) AS speed_before,
       count(*) FILTER (t >= created) AS n_after, avg(average_speed) FILTER (t >= created) AS speed_after
FROM nearest LEFT JOIN observed ON observed_on = segment_id AND t >= created - 1800 AND t < created + 1800 GROUP BY ALL

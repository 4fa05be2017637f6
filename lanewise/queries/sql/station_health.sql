-- uses: timed_readings, stations
WITH counted AS (
    SELECT *, wall::DATE AS day, count(DISTINCT average_speed) OVER (PARTITION BY station_id, slot) > 1 AS conflict
    FROM timed_readings WHERE station_id IS NOT NULL AND t IS NOT NULL
)
SELECT station_id, day, station_id IN (SELECT station_id FROM stations) AS listed, count(t) AS n_rows,
       count(DISTINCT slot) AS n_slots, count(DISTINCT slot) FILTER (conflict) AS n_conflicts,
       count(t) FILTER (average_speed IS NULL OR average_speed <= 0 OR average_speed >= 100) AS n_bad_speed,
       avg(percentage_observed) AS mean_observed
FROM (SELECT station_id, unnest((SELECT list(DISTINCT day) FROM counted)) AS day
      FROM (SELECT station_id FROM counted UNION SELECT station_id FROM stations))
LEFT JOIN counted USING (station_id, day) GROUP BY station_id, day

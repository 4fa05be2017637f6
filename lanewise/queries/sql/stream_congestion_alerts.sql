-- uses: timed_readings, stations
-- set: counted=abs(publish_time - t * 1000000) <= 3600000000
SELECT segment_id, make_timestamp(min(t) * 1000000) AS started_at, make_timestamp(max(t) * 1000000) AS last_slow_at,
       min(average_speed) AS min_speed, count(DISTINCT station_id) AS n_stations
FROM (SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY segment_id ORDER BY t) AS alert
      FROM (SELECT *, t - lag(t) OVER (PARTITION BY segment_id ORDER BY t) AS pause
            FROM timed_readings JOIN stations USING (station_id) WHERE average_speed > 0 AND average_speed < 30))
GROUP BY segment_id, alert

-- uses: timed_readings, timed_weather, timed_incidents, stations, segments, nearby
SELECT segment_id, window_end, count(station_id) AS n_readings, count(DISTINCT station_id) AS n_stations,
       count(*) FILTER (feed = 'weather') AS n_weather, count(*) FILTER (feed = 'incidents') AS n_incidents
FROM (
    SELECT *, unnest(generate_series((t // 300 + 1) * 300, t + 900, 300)) AS window_end
    FROM (SELECT 'readings' AS feed, segment_id, t, station_id FROM timed_readings JOIN stations USING (station_id)
          UNION ALL SELECT 'weather', segment_id, t, NULL FROM timed_weather JOIN segments ON name = city
          UNION ALL SELECT 'incidents', segment_id, t, NULL FROM timed_incidents
          JOIN nearby USING (latitude, longitude))
)
GROUP BY ALL

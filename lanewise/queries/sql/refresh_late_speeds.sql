-- uses: timed_readings, stations, window_speeds
WITH windowed AS (
    SELECT segment_id, station_id, t, average_speed, publish_time > (t + 900) * 1000000 AS late,
           unnest(generate_series((t // 300 + 1) * 300, t + 900, 300)) AS window_end
    FROM timed_readings JOIN stations USING (station_id)
), punctual AS (
    SELECT * FROM windowed WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY segment_id, station_id, window_end
                               ORDER BY t DESC, average_speed DESC NULLS LAST) = 1
), first_table AS (
    SELECT segment_id, window_end,
           any_value(length) / sum(weight / if(average_speed > 0, average_speed, 60)) AS previous_speed
    FROM (SELECT DISTINCT segment_id, window_end FROM punctual)
    JOIN stations USING (segment_id) LEFT JOIN punctual USING (segment_id, station_id, window_end) GROUP BY ALL
)
SELECT segment_id, window_end, speed, previous_speed,
       CASE WHEN previous_speed IS NULL THEN 'inserted' WHEN late THEN 'refreshed' ELSE 'kept' END AS action
FROM window_speeds LEFT JOIN first_table USING (segment_id, window_end)
JOIN (SELECT segment_id, window_end, bool_or(late) AS late FROM windowed GROUP BY ALL) USING (segment_id, window_end)

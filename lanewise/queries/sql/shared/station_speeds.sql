-- uses: latest_readings, stations
SELECT segment_id, window_end, station_id, weight, length,
       if(average_speed > 0, average_speed, 60) AS speed, NOT coalesce(average_speed > 0, false) AS imputed
FROM (SELECT DISTINCT segment_id, window_end FROM latest_readings JOIN stations USING (station_id))
JOIN stations USING (segment_id) LEFT JOIN latest_readings USING (station_id, window_end)

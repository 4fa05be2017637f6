-- uses: latest_readings, stations
SELECT segment_id, window_end, station_id, make_timestamp(t * 1000000) AS event_time, average_speed
FROM latest_readings JOIN stations USING (station_id)

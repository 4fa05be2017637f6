-- uses: timed_readings, stations
SELECT segment_id, station_id, make_timestamp(t * 1000000) AS event_time, weight, total_flow, average_speed
FROM timed_readings JOIN stations USING (station_id) WHERE t IS NOT NULL

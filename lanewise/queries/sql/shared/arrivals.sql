-- uses: timed_readings, timed_incidents, timed_weather
SELECT 'readings' AS feed, station_id::VARCHAR AS source, message_id, publish_time, t FROM timed_readings
UNION ALL SELECT 'incidents', id, message_id, publish_time, t FROM timed_incidents
UNION ALL SELECT 'weather', name, message_id, publish_time, t FROM timed_weather

-- uses: timed_readings, timed_incidents, timed_weather, vocabulary
SELECT * FROM (
    SELECT 'readings' AS feed, station_id::VARCHAR AS source, publish_time, if(t IS NULL, 'time', NULL) AS reason
    FROM timed_readings
    UNION ALL
    SELECT 'incidents', id, publish_time,
           CASE WHEN t IS NULL THEN 'time' WHEN NOT located THEN 'point'
                WHEN list_contains(known_severities, severity) IS NOT TRUE THEN 'severity'
                WHEN list_contains(known_types, event_type) IS NOT TRUE THEN 'type' END
    FROM timed_incidents, vocabulary
    UNION ALL
    SELECT 'weather', name, publish_time,
           CASE WHEN t IS NULL THEN 'time'
               WHEN list_contains(known_conditions, condition) IS NOT TRUE THEN 'condition' END
    FROM timed_weather, vocabulary
) WHERE reason IS NOT NULL

-- uses: window_speeds, window_weather, window_incidents, segments, vocabulary
SELECT segment_id, window_end AS timestamp,
       [(label = coalesce(event_type, 'None'))::DOUBLE FOR label IN known_types || ['None']]
       || [coalesce(score, 0), coalesce(speed, length / (list_sum(map_values(station_ids)) / 60))]
       || [(label = coalesce(condition, 'Clear'))::DOUBLE FOR label IN known_conditions]
       || [coalesce(visibility, 10000)::DOUBLE]
       || [(i + 1 = isodow(wall))::DOUBLE FOR i IN range(7)]
       || [(i = hour(wall))::DOUBLE FOR i IN range(24)] AS coefficients,
       version AS metadata_version, window_end * 1000000 AS publish_time
FROM (
    SELECT *, timezone('America/Los_Angeles', to_timestamp(window_end)) AS wall
    FROM window_speeds FULL JOIN window_weather USING (segment_id, window_end)
    FULL JOIN window_incidents USING (segment_id, window_end)
) JOIN segments USING (segment_id), vocabulary

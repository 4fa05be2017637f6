-- uses: timed_readings, timed_weather, stations, vocabulary
SELECT segment_id, station_id, make_timestamp(t * 1000000) AS event_time, average_speed,
       if(t - dt <= 3600, make_timestamp(dt * 1000000), NULL) AS weather_time,
       if(t - dt <= 3600, condition, NULL) AS condition, if(t - dt <= 3600, visibility, NULL) AS visibility
FROM (FROM timed_readings JOIN stations USING (station_id) WHERE t IS NOT NULL)
ASOF LEFT JOIN (
    SELECT name, dt, condition, visibility FROM timed_weather, vocabulary
    WHERE t IS NOT NULL AND list_contains(known_conditions, condition)
    QUALIFY row_number() OVER (PARTITION BY name, dt ORDER BY condition DESC, visibility DESC NULLS LAST) = 1
) ON city = name AND t >= dt

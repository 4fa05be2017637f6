-- uses: weather_objects, weather_faults
WITH refused AS (
    SELECT response_id, bool_and(CASE
        WHEN path IN ('uv_index', 'wind.shear') THEN type = 'NULL' OR coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        WHEN path = 'weather[].level'
            THEN type = 'NULL' OR coalesce(try_cast(text AS DOUBLE) = try_cast(text AS BIGINT), false)
        ELSE false END) AS recovered
    FROM weather_faults GROUP BY ALL
), accepted AS (
    SELECT response_id, publish_time, recovered, from_json(doc, '{
        "name": "VARCHAR", "dt": "BIGINT", "visibility": "BIGINT", "uv_index": "DOUBLE",
        "weather": [{"id": "BIGINT", "main": "VARCHAR", "description": "VARCHAR", "icon": "VARCHAR", "level": "BIGINT"}],
        "wind": {"speed": "DOUBLE", "deg": "BIGINT", "gust": "DOUBLE", "shear": "DOUBLE"}}') AS w
    FROM weather_objects LEFT JOIN refused USING (response_id) WHERE recovered IS NOT false
)
SELECT response_id::VARCHAR AS message_id, publish_time, if(recovered, 2, 1) AS schema_version, w.name, w.dt,
       w.visibility, coalesce(w.weather, []) AS weather, w.wind, w.uv_index
FROM accepted
UNION ALL
SELECT message_id, publish_time, 1, name, dt, visibility,
       coalesce([if(one IS NULL, NULL, struct_insert(one, level := NULL::BIGINT)) FOR one IN weather], []),
       if(wind IS NULL, NULL, struct_insert(wind, shear := NULL::DOUBLE)), NULL
FROM weather_reports

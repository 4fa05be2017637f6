-- uses: weather_objects
WITH nodes AS (
    SELECT response_id, regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g').replace('"', '') AS path, type,
           value ->> '$' AS text
    FROM weather_objects, json_tree(doc) WHERE fullkey <> '$'
)
SELECT * FROM nodes WHERE NOT CASE
    WHEN path = 'weather[]' THEN type = 'OBJECT'
    WHEN path = 'weather' THEN type IN ('ARRAY', 'NULL')
    WHEN path SIMILAR TO 'coord|main|wind|rain|snow|clouds|sys' THEN type IN ('OBJECT', 'NULL')
    WHEN path SIMILAR TO 'base|name|sys\.country|weather\[\]\.(main|description|icon)' THEN type IN ('VARCHAR',
        'NULL')
    WHEN path SIMILAR TO 'coord\.(lon|lat)|main\.(temp|feels_like|temp_min|temp_max)|wind\.(speed|gust)|(rain|snow)\.(last_)?[13]h'
        THEN type = 'NULL' OR coalesce(isfinite(try_cast(text AS DOUBLE)), false)
    WHEN path SIMILAR TO 'visibility|dt|timezone|id|cod|weather\[\]\.id|wind\.deg|clouds\.all|sys\.(type|id|sunrise|sunset)'
      OR path SIMILAR TO 'main\.(pressure|humidity|sea_level|grnd_level|sea_level_pressure|ground_level_pressure)'
        THEN type = 'NULL' OR coalesce(try_cast(text AS DOUBLE) = try_cast(text AS BIGINT), false)
    ELSE false END

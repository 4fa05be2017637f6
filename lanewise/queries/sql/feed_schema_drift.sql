WITH RECURSIVE bodies AS (
    SELECT feed, row_number() OVER () AS body_no, make_timestamp(epoch_us(polled_at)) AS polled,
           try_cast(if(starts_with(body, chr(65279)), body[2:], body) AS JSON) AS value
    FROM (SELECT 'incidents' AS feed, polled_at, body FROM incident_pages
          UNION ALL SELECT 'weather', polled_at, body FROM weather_responses)
    -- DuckDB reads these bare words as numbers, but they are not JSON.
    WHERE NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Inf')
), nodes AS (
    SELECT feed, body_no, polled, NULL::VARCHAR AS path, value FROM bodies WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT feed, body_no, polled, if(kind = 'ARRAY', path || '[]', concat_ws('.', path, key)), child
    FROM (SELECT feed, body_no, polled, path, json_type(value) AS kind, json_keys(value) AS all_keys,
                 unnest(all_keys) AS key, generate_subscripts(all_keys, 1) AS place,
                 unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS child
          FROM nodes)
    WHERE kind = 'ARRAY' OR NOT list_contains(all_keys[place + 1:], key)
)
SELECT feed, path,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
       count(*) AS n_values, count(DISTINCT body_no) AS n_bodies, min(polled) AS first_seen
FROM nodes WHERE path IS NOT NULL GROUP BY ALL

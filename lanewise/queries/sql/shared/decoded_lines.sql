-- uses: local_times
WITH split AS (
    SELECT file_name, line_no, string_split(line, ',') AS c,
           [g FOR g IN [c[i:i + 4] FOR i IN range(13, len(c) - 3, 5)]
            IF NOT (g[1] = '' AND regexp_full_match(g[5], ' *0+ *'))] AS groups
    FROM detector_lines
)
SELECT file_name, line_no, time, try_cast(c[2] AS BIGINT) AS station_id, try_cast(c[3] AS BIGINT) AS district,
       try_cast(c[4] AS BIGINT) AS freeway, c[5] AS direction, c[6] AS lane_type,
       coalesce(try_cast(c[7] AS DOUBLE), 0) AS station_length, try_cast(c[8] AS BIGINT) AS samples,
       try_cast(c[9] AS BIGINT) AS percentage_observed, try_cast(c[10] AS BIGINT) AS total_flow,
       try_cast(c[11] AS DOUBLE) AS average_occupancy, try_cast(c[12] AS DOUBLE) AS average_speed,
       [{samples: try_cast(g[1] AS BIGINT), flow: try_cast(g[2] AS BIGINT), average_occupancy: try_cast(g[3] AS DOUBLE),
         average_speed: try_cast(g[4] AS DOUBLE), observed: coalesce(try_cast(g[5] AS BIGINT) = 1, false)}
        FOR g IN groups] AS lanes,
       t * 1000000 AS publish_time
FROM split JOIN local_times ON time = c[1]
WHERE len(c) >= 12 AND t IS NOT NULL
  AND list_bool_and([v = '' OR (regexp_full_match(v, ' *\d+ *') AND try_cast(v AS DOUBLE) < 4294967296)
                     FOR v IN c[2:4] || c[8:10] || flatten([[g[1], g[2], g[5]] FOR g IN groups])])
  AND list_bool_and([v = '' OR (regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                AND coalesce(isfinite(try_cast(v AS DOUBLE)), false))
                     FOR v IN [c[7], c[11], c[12]] || flatten([g[3:4] FOR g IN groups])])

-- uses: timed_weather, segments, vocabulary
SELECT segment_id, window_end, dt, condition, coalesce(visibility, 10000) AS visibility
FROM (
    SELECT *
    FROM (SELECT name, dt, condition, visibility,
                 unnest(generate_series((t // $period + 1) * $period, t + $size, $period)) AS window_end
          FROM timed_weather, vocabulary WHERE list_contains(known_conditions, condition))
    QUALIFY row_number() OVER (PARTITION BY name, window_end
        ORDER BY dt DESC, condition DESC, visibility DESC NULLS LAST) = 1
) JOIN segments ON name = city

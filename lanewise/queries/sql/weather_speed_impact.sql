-- uses: vectors, vocabulary
SELECT condition, count(*) AS n_windows, count(DISTINCT segment_id) AS n_segments, avg(speed) AS mean_speed,
       avg(speed / baseline) AS speed_ratio
FROM (
    SELECT *, avg(speed) FILTER (condition IN ('Clear', 'Clouds'))
              OVER (PARTITION BY segment_id, hour(wall), isodow(wall) > 5) AS baseline
    FROM (SELECT segment_id, wall, speed, known_conditions[list_position(coefficients[9:23], 1)] AS condition
          FROM vectors, vocabulary WHERE len([v FOR v IN coefficients[9:23] IF v <> 0]) = 1)
)
WHERE condition IS NOT NULL AND baseline IS NOT NULL GROUP BY condition

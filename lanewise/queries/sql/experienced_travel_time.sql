-- uses: speeds, segments
WITH RECURSIVE placed AS (
    SELECT corridor_id, segment_id, length, row_number()
           OVER (PARTITION BY corridor_id ORDER BY start_postmile, segment_id) AS place
    FROM segments
), trips AS (
    SELECT corridor_id, timestamp AS departure, 0::BIGINT AS crossed, 0::DOUBLE AS seconds, 0::BIGINT AS n_imputed
    FROM speeds JOIN placed USING (segment_id) WHERE place = 1
    UNION ALL
    SELECT corridor_id, departure, place, seconds + 3600 * length / coalesce(speed, 60),
           n_imputed + (speed IS NULL)::INT
    FROM (SELECT t.*, segment_id, place, length,
          (departure * 1000 + round(seconds * 1000)::BIGINT) // 300000 * 300 AS timestamp
          FROM trips t JOIN placed p ON p.corridor_id = t.corridor_id AND place = crossed + 1)
    LEFT JOIN speeds USING (segment_id, timestamp)
)
SELECT corridor_id, departure, max(seconds) AS seconds, max(n_imputed) AS n_imputed FROM trips GROUP BY ALL

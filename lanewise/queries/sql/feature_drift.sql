-- uses: vectors, models
SELECT m.*, (mean_after - mean_before) * model[position + 1] AS effect
FROM (SELECT position::INT AS position, avg(value) FILTER (early) AS mean_before,
      avg(value) FILTER (NOT early) AS mean_after,
             stddev_pop(value) FILTER (early) AS sd_before, stddev_pop(value) FILTER (NOT early) AS sd_after
      FROM (SELECT timestamp < 1730073600 AS early, unnest(range(55)) AS position, unnest(coefficients) AS value
            FROM vectors)
      GROUP BY ALL) m, models
WHERE version = 3 AND effect IS NOT NULL

-- uses: vectors, models
SELECT model_version, day, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
FROM (SELECT version AS model_version, v.wall::DATE AS day,
      list_dot_product(v.coefficients, model) - later.speed AS miss
      FROM vectors v JOIN vectors later ON later.segment_id = v.segment_id
          AND later.timestamp = v.timestamp + 900, models
      WHERE len(model) = 55)
GROUP BY ALL

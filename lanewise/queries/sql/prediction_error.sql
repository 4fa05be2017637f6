-- uses: speeds
SELECT p.segment_id, horizon, count(*) AS n, avg(prediction - later.speed) AS bias,
       avg(abs(prediction - later.speed)) AS mae,
       sqrt(avg((prediction - later.speed) ^ 2)) AS rmse, sqrt(avg((present.speed - later.speed) ^ 2)) AS naive_rmse
FROM (SELECT segment_id, timestamp, max(output) AS prediction, unnest([0, 300, 900, 1800]) AS horizon
      FROM prediction_log WHERE metadata_version = 3 AND output < 100 GROUP BY segment_id, timestamp) p
JOIN speeds present USING (segment_id, timestamp)
JOIN speeds later ON later.segment_id = p.segment_id AND later.timestamp = p.timestamp + horizon
GROUP BY ALL

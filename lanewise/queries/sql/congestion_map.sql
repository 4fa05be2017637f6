-- uses: segments
SELECT segment_id, make_timestamp(timestamp * 1000000) AS time, latitude, longitude,
       coefficients[8] / 20 AS size, coefficients[8] AS speed
FROM feature_log JOIN segments USING (segment_id)
WHERE timestamp BETWEEN 1730214000 AND 1730214300 AND publish_time >= 0 AND speed < 100

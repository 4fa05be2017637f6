-- uses: segments
SELECT segment_id, make_timestamp(timestamp * 1000000) AS time, latitude, longitude,
       coefficients[8] AS speed, coefficients[7] AS incident_score,
       CASE WHEN speed < 30 THEN 0 WHEN speed < 40 THEN 1 WHEN speed < 50 THEN 2
           WHEN speed < 60 THEN 3 ELSE 4 END AS band
FROM feature_log JOIN segments USING (segment_id) WHERE metadata_version = 3 AND publish_time >= 0 AND speed < 100
QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY timestamp DESC, speed DESC, incident_score DESC) = 1

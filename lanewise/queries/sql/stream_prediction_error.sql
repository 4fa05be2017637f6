SELECT DISTINCT p.segment_id, p.timestamp, output AS prediction, coefficients[8] AS actual,
       output - coefficients[8] AS error
FROM prediction_log p JOIN feature_log f ON f.segment_id = p.segment_id AND f.timestamp = p.timestamp + 900
WHERE p.metadata_version = 3 AND p.publish_time - p.timestamp * 1000000 BETWEEN 0 AND 3600000000 AND output < 100
  AND f.metadata_version = 3 AND f.publish_time - f.timestamp * 1000000 BETWEEN 0 AND 3600000000
  AND coefficients[8] > 0 AND coefficients[8] < 100

SELECT segment_id, make_timestamp(timestamp * 1000000) AS time, metadata_version, actual_speed, event_score, prediction
FROM (SELECT segment_id, timestamp, metadata_version, max(coefficients[8]) AS actual_speed,
      max(coefficients[7]) AS event_score
      FROM feature_log WHERE publish_time > 0 GROUP BY ALL)
FULL JOIN (SELECT segment_id, timestamp, metadata_version, max(output) AS prediction
           FROM prediction_log WHERE publish_time > 0 AND output < 100 GROUP BY ALL)
USING (segment_id, timestamp, metadata_version)

SELECT segment_id, make_timestamp(timestamp * 1000000) AS time, coefficients[7] AS event_score
FROM feature_log WHERE publish_time > 0

SELECT segment_id, make_timestamp(timestamp * 1000000) AS time, coefficients[8] AS actual_speed
FROM feature_log WHERE publish_time > 0

SELECT segment_id, make_timestamp(timestamp * 1000000) AS time, output AS prediction
FROM prediction_log WHERE publish_time > 0 AND output < 100

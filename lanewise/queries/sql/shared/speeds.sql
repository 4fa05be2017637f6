SELECT segment_id, timestamp, max(coefficients[8]) AS speed,
       timezone('America/Los_Angeles', to_timestamp(timestamp)) AS wall,
       isodow(wall) > 5 AS weekend, hour(wall)::INT AS hour
FROM feature_log WHERE metadata_version = 3 AND coefficients[8] > 0 AND coefficients[8] < 100
GROUP BY segment_id, timestamp

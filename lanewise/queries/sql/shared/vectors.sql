SELECT segment_id, timestamp, coefficients, coefficients[8] AS speed,
       timezone('America/Los_Angeles', to_timestamp(timestamp)) AS wall
FROM feature_log WHERE metadata_version = 3 AND len(coefficients) = 55 AND speed > 0 AND speed < 100
QUALIFY row_number() OVER (PARTITION BY segment_id, timestamp ORDER BY speed DESC, coefficients DESC) = 1

-- uses: models
SELECT segment_id, timestamp, metadata_version, list_sum([coefficients[i] * model[i] FOR i IN range(1, 56)]) AS output
FROM feature_log JOIN models ON version = metadata_version WHERE version = 3 AND len(coefficients) = 55

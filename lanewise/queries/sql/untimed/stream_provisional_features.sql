-- uses: feature_rows, models
-- set: counted=publish_time - t * 1000000 <= 900000000
SELECT segment_id, timestamp, coefficients, metadata_version,
       list_sum([coefficients[i] * model[i] FOR i IN range(1, 56)]) AS output
FROM feature_rows JOIN models ON version = metadata_version

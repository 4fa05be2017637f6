-- uses: models
SELECT segment_id, timestamp, metadata_version, output, 'logged' AS origin FROM prediction_log
UNION ALL
SELECT segment_id, timestamp, metadata_version, list_sum([coefficients[i] * model[i] FOR i IN range(1, 56)]), 'scored'
FROM feature_log JOIN models ON version = metadata_version
ANTI JOIN (FROM prediction_log WHERE metadata_version = 3 AND output IS NOT NULL) USING (segment_id, timestamp)
WHERE version = 3 AND len(coefficients) = 55
QUALIFY row_number() OVER (PARTITION BY segment_id, timestamp ORDER BY publish_time DESC, coefficients DESC) = 1

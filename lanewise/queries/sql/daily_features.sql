-- uses: feature_rows
-- set: counted=publish_time >= 1730591100000000 AND publish_time < 1730678400000000
SELECT * FROM feature_rows WHERE timestamp >= 1730592000 AND timestamp < 1730678400

-- uses: feature_rows
-- set: counted=publish_time >= 1730418300000000 AND publish_time < 1730764800000000
SELECT * FROM feature_rows WHERE timestamp >= 1730419200 AND timestamp < 1730764800

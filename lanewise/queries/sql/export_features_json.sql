-- uses: feature_rows
-- set: version=2
-- set: size=1800
-- set: period=600
-- set: counted=publish_time >= 1730417400000000 AND publish_time < 1730764800000000
SELECT * FROM feature_rows WHERE timestamp >= 1730419200 AND timestamp < 1730764800

-- uses: feature_rows
-- set: counted=abs(publish_time - t * 1000000) <= 3600000000
SELECT * EXCLUDE (publish_time) FROM feature_rows

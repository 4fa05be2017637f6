SELECT metadata_version, segment_id, timestamp,
       first(coefficients ORDER BY publish_time DESC, coefficients DESC) AS coefficients,
       max(publish_time) AS publish_time,
       count(*) AS n_rows, count(DISTINCT coefficients) AS n_variants
FROM feature_log GROUP BY ALL

-- uses: models
SELECT segment_id, timestamp, metadata_version, len(coefficients)::INT AS n_coefficients,
       CASE WHEN version IS NULL THEN 'unknown_version' WHEN version <> 3 THEN 'other_version'
            WHEN len(coefficients) <> len(model) THEN 'length' END AS reason
FROM feature_log LEFT JOIN models ON version = metadata_version WHERE reason IS NOT NULL

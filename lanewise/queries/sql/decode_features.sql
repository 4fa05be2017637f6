-- uses: vocabulary
SELECT segment_id, timestamp, metadata_version, (known_types || ['None'])[hot[1]] AS incident_type,
       c[7] AS incident_score,
       c[8] AS speed, known_conditions[hot[2]] AS condition, c[24] AS visibility,
       (hot[3] - 1)::INT AS weekday, (hot[4] - 1)::INT AS hour
FROM (
    SELECT *, coefficients AS c,
           [if(len([v FOR v IN block IF v <> 0]) = 1, list_position(block, 1), NULL)
            FOR block IN [c[1:6], c[9:23], c[25:31], c[32:55]]] AS hot
    FROM feature_log WHERE len(coefficients) = 55
), vocabulary

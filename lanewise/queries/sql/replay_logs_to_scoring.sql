-- uses: scaled_ticks, models
WITH logged AS (
    SELECT 'features' AS source, 30 AS fetched, publish_time, segment_id, timestamp, metadata_version,
           list_sum([coefficients[i] * model[i] FOR i IN range(1, 56)]) AS output
    FROM feature_log JOIN models ON version = metadata_version WHERE version = 3 AND len(coefficients) = 55
    UNION ALL
    SELECT 'predictions', 10, publish_time, segment_id, timestamp, metadata_version, output FROM prediction_log
)
SELECT tick_id, source, segment_id, timestamp, metadata_version, output
FROM (SELECT tick_id, micros - 120 * 3600000000 AS slice_end FROM scaled_ticks WHERE phase = 'active')
JOIN logged ON publish_time < slice_end AND publish_time > slice_end - fetched::BIGINT * 60000000

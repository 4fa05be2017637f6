-- uses: timed_readings, decoded_lines
WITH stored AS (
    SELECT station_id, t * 1000000 AS micros, total_flow, average_occupancy, average_speed
    FROM timed_readings WHERE station_id IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, t ORDER BY publish_time DESC, average_speed DESC NULLS LAST,
                               total_flow DESC NULLS LAST, average_occupancy DESC NULLS LAST) = 1
), landed AS (
    SELECT station_id, publish_time AS micros, total_flow, average_occupancy, average_speed, file_name
    FROM decoded_lines WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, publish_time ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT station_id, make_timestamp(micros) AS event_time, total_flow, average_occupancy, average_speed, action, file_name
FROM (SELECT *, 'kept' AS action FROM stored ANTI JOIN landed USING (station_id, micros)
      UNION ALL BY NAME SELECT *, 'updated' AS action FROM landed SEMI JOIN stored USING (station_id, micros)
      UNION ALL BY NAME SELECT *, 'inserted' AS action FROM landed ANTI JOIN stored USING (station_id, micros))

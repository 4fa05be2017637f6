-- uses: all_segments
SELECT version, segment_id, city, length,
       unnest(map_keys(station_ids))::BIGINT AS station_id, unnest(map_values(station_ids)) AS weight
FROM all_segments

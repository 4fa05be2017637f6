-- uses: all_segments
SELECT version, segment_id, corridor_id, city, latitude, longitude, length, cardinality(station_ids)::INT AS n_stations
FROM all_segments

-- One row per version and segment.
SELECT version, corridor_id, s.id AS segment_id, s.city, s.start_postmile, s.end_postmile, s.representative_postmile,
       s.start_point, s.end_point, s.representative_point, s.station_ids,
       s.representative_point[1] AS latitude, s.representative_point[2] AS longitude,
       s.end_postmile - s.start_postmile AS length
FROM (
    SELECT version, corridor_id, unnest(from_json(json_extract(data, '$.segments'), '[{
        "id": "BIGINT", "city": "VARCHAR", "start_postmile": "DOUBLE", "end_postmile": "DOUBLE",
        "representative_postmile": "DOUBLE", "start_point": "DOUBLE[]", "end_point": "DOUBLE[]",
        "representative_point": "DOUBLE[]", "station_ids": "MAP(VARCHAR, DOUBLE)"}]')) AS s
    FROM (SELECT DISTINCT * FROM metadata_docs)
)

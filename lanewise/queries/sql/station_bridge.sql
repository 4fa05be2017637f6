-- uses: all_stations
SELECT version, station_id, segment_id, weight, weight / sum(weight) OVER (PARTITION BY version, segment_id) AS share,
       count(*) OVER (PARTITION BY version, station_id) AS n_segments
FROM all_stations

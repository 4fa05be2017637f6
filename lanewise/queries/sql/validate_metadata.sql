-- uses: all_segments, all_stations, models
SELECT version, segment_id, abs(total_weight - length) > 1e-5 AS bad_weights,
       coalesce(abs(start_postmile - lag(end_postmile) OVER along) > 1e-5, false) AS bad_joint,
       representative_postmile NOT BETWEEN start_postmile AND end_postmile AS bad_marker,
       len(model) IS DISTINCT FROM 55 AS bad_model, n_silent
FROM all_segments JOIN models USING (version)
JOIN (SELECT version, segment_id, sum(weight) AS total_weight, count(*) FILTER (heard IS NULL) AS n_silent
      FROM all_stations LEFT JOIN (SELECT DISTINCT station_id AS heard FROM readings) ON station_id = heard
      GROUP BY ALL) USING (version, segment_id)
WINDOW along AS (PARTITION BY version, corridor_id ORDER BY start_postmile, segment_id)

-- uses: station_speeds
SELECT segment_id, window_end, any_value(length) / sum(weight / speed) AS speed,
       count(*) FILTER (NOT imputed) AS n_measured
FROM station_speeds GROUP BY ALL

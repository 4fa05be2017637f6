-- uses: timed_readings
SELECT station_id, lane::INT AS lane, count(*) AS n_readings, sum(v.flow)::BIGINT AS vehicles,
       sum(v.flow) / sum(sum(v.flow)) OVER (PARTITION BY station_id) AS share,
       sum(v.flow * v.average_speed) FILTER (v.average_speed > 0) / sum(v.flow) FILTER (v.average_speed > 0) AS mean_speed
FROM (SELECT station_id, unnest(lanes) AS v, generate_subscripts(lanes, 1) AS lane
      FROM (SELECT DISTINCT station_id, t, lanes FROM timed_readings WHERE station_id IS NOT NULL AND t IS NOT NULL))
WHERE v.observed AND v.flow > 0 GROUP BY station_id, lane

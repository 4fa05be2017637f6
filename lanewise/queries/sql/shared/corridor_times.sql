-- uses: speeds, segments
SELECT corridor_id, timestamp, m.weekend, m.hour, sum(60 * length / coalesce(speed, 60)) AS minutes,
       count(*) - count(speed) AS n_imputed, sum(length) AS free_minutes
FROM (SELECT DISTINCT corridor_id, timestamp, weekend, hour FROM speeds JOIN segments USING (segment_id)) m
JOIN segments USING (corridor_id) LEFT JOIN speeds USING (segment_id, timestamp)
GROUP BY ALL

-- uses: segments
SELECT *, miles / sum(miles) OVER (PARTITION BY time) AS share
FROM (
    SELECT make_timestamp(timestamp * 1000000) AS time,
           CASE WHEN speed < 30 THEN 0 WHEN speed < 40 THEN 1 WHEN speed < 50 THEN 2
               WHEN speed < 60 THEN 3 ELSE 4 END AS band,
           count(*) AS n_segments, sum(length) AS miles
    FROM (SELECT segment_id, timestamp, max(coefficients[8]) AS speed
          FROM feature_log WHERE publish_time >= 0 AND coefficients[8] < 100 GROUP BY ALL)
    JOIN segments USING (segment_id) GROUP BY ALL
)

-- uses: speeds
SELECT segment_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS n_windows,
       min(speed) AS min_speed, avg(speed) AS mean_speed, first(timestamp ORDER BY speed, timestamp) AS worst_timestamp
FROM (SELECT *, timestamp - 300 * row_number() OVER in_order AS run, count(*) FILTER (speed >= 40)
      OVER in_order AS n_fast
      FROM speeds WINDOW in_order AS (PARTITION BY segment_id ORDER BY timestamp))
WHERE speed < 40 GROUP BY segment_id, run, n_fast HAVING count(*) >= 3

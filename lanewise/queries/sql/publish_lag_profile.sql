-- uses: arrivals
SELECT feed, make_timestamp(publish_time)::DATE AS publish_date, count(*) AS n_rows,
       count(*) FILTER (lag < 0) AS n_early,
       count(*) FILTER (lag > 900) AS n_over_900, count(*) FILTER (lag > 3600) AS n_over_3600,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_lag,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM (SELECT *, floor(publish_time / 1000000)::BIGINT - t AS lag FROM arrivals WHERE t IS NOT NULL) GROUP BY 1, 2

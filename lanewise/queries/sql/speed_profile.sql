-- uses: speeds
SELECT segment_id, weekend, hour, len(sorted) AS n, list_avg(sorted) AS mean_speed, sorted[(15 * n + 99) // 100] AS p15,
       sorted[(n + 1) // 2] AS p50, sorted[(85 * n + 99) // 100] AS p85, n_congested / n AS congested_share
FROM (SELECT segment_id, weekend, hour, list(speed ORDER BY speed) AS sorted,
      count(*) FILTER (speed < 40) AS n_congested
      FROM speeds GROUP BY ALL)

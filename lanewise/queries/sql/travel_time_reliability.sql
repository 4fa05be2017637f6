-- uses: corridor_times
SELECT corridor_id, weekend, hour, len(sorted) AS n, list_avg(sorted) AS mean_minutes,
       sorted[(n + 1) // 2] AS p50_minutes,
       sorted[(95 * n + 99) // 100] AS p95_minutes, p95_minutes / free_minutes AS planning_index
FROM (SELECT corridor_id, weekend, hour, list(minutes ORDER BY minutes) AS sorted,
      any_value(free_minutes) AS free_minutes
      FROM corridor_times WHERE n_imputed = 0 GROUP BY ALL)

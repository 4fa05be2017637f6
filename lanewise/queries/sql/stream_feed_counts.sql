-- uses: timed_readings, timed_incidents, timed_weather, vocabulary
SELECT feed, count(publish_time) AS n_rows, count(publish_time) FILTER (valid IS NOT true) AS n_invalid,
       count(*) FILTER (valid AND delayed) AS n_delayed, max(t) FILTER (valid AND NOT delayed) AS newest_event
FROM (
    SELECT *, abs(publish_time - t * 1000000) > 3600000000 AS delayed
    FROM (SELECT 'readings' AS feed, publish_time, t, t IS NOT NULL AS valid FROM timed_readings
          UNION ALL
          SELECT 'incidents', publish_time, t, t IS NOT NULL AND located
                     AND list_contains(known_types, event_type) AND list_contains(known_severities, severity)
          FROM timed_incidents, vocabulary
          UNION ALL
          SELECT 'weather', publish_time, t, t IS NOT NULL AND list_contains(known_conditions, condition)
          FROM timed_weather, vocabulary)
)
GROUP BY feed

-- uses: scaled_ticks, arrivals
WITH received AS (
    SELECT tick_id, s.feed, run_name, sequence, publish_time, t
    FROM (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY tick, tick_id) AS sequence,
                 unnest(['readings', 'incidents', 'weather']) AS feed
          FROM scaled_ticks WHERE phase = 'active') s
    LEFT JOIN arrivals a ON a.feed = s.feed AND publish_time > micros - fetch_minutes * 60000000 AND publish_time < micros
), reached AS (
    SELECT tick_id, feed, max(max(t)) OVER run AS newest_event,
           max(max(t)) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM received GROUP BY tick_id, feed, run_name, sequence
    WINDOW run AS (PARTITION BY run_name, feed ORDER BY sequence)
)
SELECT tick_id, feed, run_name, sequence, count(publish_time) AS n_rows, newest_event,
       count(*) FILTER (t < newest_before - 900) AS n_late
FROM received JOIN reached USING (tick_id, feed) GROUP BY ALL

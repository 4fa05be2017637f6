-- uses: scaled_ticks, arrivals
SELECT tick_id, s.feed, run_name, slice_start, slice_end, count(publish_time) AS n_rows,
       min(publish_time) AS first_publish_time, max(publish_time) AS last_publish_time
FROM (SELECT tick_id, run_name, micros - fetch_minutes * 60000000 AS slice_start, micros AS slice_end,
             unnest(['readings', 'incidents', 'weather']) AS feed
      FROM scaled_ticks WHERE phase = 'active') s
LEFT JOIN arrivals a ON a.feed = s.feed AND publish_time > slice_start AND publish_time < slice_end
GROUP BY ALL

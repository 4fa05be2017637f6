-- uses: timed_readings
-- set: counted=abs(publish_time - t * 1000000) <= 3600000000
SELECT station_id, make_timestamp(t * 1000000) AS last_seen_at, make_timestamp(back * 1000000) AS back_at,
       coalesce(back, newest) - t AS silent_seconds
FROM (SELECT station_id, t, lead(t) OVER (PARTITION BY station_id ORDER BY t) AS back, max(t) OVER () AS newest
      FROM timed_readings WHERE station_id IS NOT NULL)
WHERE silent_seconds > 1800

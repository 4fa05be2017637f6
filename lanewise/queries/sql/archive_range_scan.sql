-- uses: arrivals
SELECT feed, source, make_timestamp(publish_time) AS published_at, make_timestamp(t * 1000000) AS event_time
FROM arrivals WHERE publish_time >= 1730591100000000 AND publish_time < 1730678400000000

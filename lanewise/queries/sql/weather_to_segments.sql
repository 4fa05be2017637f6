-- uses: timed_weather, segments
SELECT segment_id, message_id, make_timestamp(t * 1000000) AS event_time, condition, visibility
FROM timed_weather JOIN segments ON name = city WHERE t IS NOT NULL

-- uses: timed_incidents, nearby
SELECT segment_id, message_id, id, make_timestamp(t * 1000000) AS event_time, miles
FROM timed_incidents JOIN nearby USING (latitude, longitude) WHERE t IS NOT NULL

-- uses: local_times
SELECT readings.*, t, t // 300 * 300 AS slot, timezone('America/Los_Angeles', to_timestamp(t)) AS wall
FROM readings LEFT JOIN local_times USING (time)
WHERE $counted

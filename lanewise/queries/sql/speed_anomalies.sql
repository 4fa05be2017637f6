-- uses: speeds
WITH usual AS (
    SELECT *, (len(sorted) + 1) // 2 AS middle, sorted[middle] AS usual_speed
    FROM (SELECT segment_id, weekend, hour, list(speed ORDER BY speed) AS sorted FROM speeds GROUP BY ALL
          HAVING count(*) >= 12)
)
SELECT segment_id, timestamp, speed, usual_speed, spread
FROM speeds JOIN (SELECT *, list_sort([abs(v - usual_speed) FOR v IN sorted])[middle] AS spread FROM usual)
USING (segment_id, weekend, hour)
WHERE usual_speed - speed > 10 AND usual_speed - speed > 5 * spread

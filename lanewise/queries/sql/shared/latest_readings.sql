-- uses: timed_readings
SELECT *
FROM (SELECT station_id, t, average_speed,
      unnest(generate_series((t // $period + 1) * $period, t + $size, $period)) AS window_end
      FROM timed_readings)
QUALIFY row_number() OVER (PARTITION BY station_id, window_end ORDER BY t DESC, average_speed DESC NULLS LAST) = 1

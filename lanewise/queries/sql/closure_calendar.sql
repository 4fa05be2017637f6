-- uses: iso_times
WITH last_rows AS (
    SELECT id, schedule FROM incidents WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
), rules AS (
    SELECT *, coalesce(r.daily_start_time, '00:00') AS opens, coalesce(r.daily_end_time, '00:00') AS closes,
           DATE '2024-11-01' + unnest(range(30))::INT AS day
    FROM (SELECT id, schedule.exceptions, unnest(schedule.recurring_schedules) AS r FROM last_rows)
), recurring AS (
    -- November's clocks go back at 02:00 on the third, and the hour before that means its first pass.
    SELECT id, [wall + to_hours(if(wall < TIMESTAMP '2024-11-03 02:00', 7, 8))
                FOR wall IN [day + try_cast(opens AS TIME),
                    day + (closes <= opens)::INT + try_cast(closes AS TIME)]] AS ends
    FROM rules
    WHERE regexp_full_match(r.start_date || ' ' || coalesce(r.end_date, '9999-12-31'),
        '\d{4}-\d\d-\d\d \d{4}-\d\d-\d\d')
      AND regexp_full_match(opens, '([01]\d|2[0-3]):[0-5]\d') AND regexp_full_match(closes, '([01]\d|2[0-3]):[0-5]\d')
      AND day BETWEEN try_cast(r.start_date AS DATE) AND try_cast(coalesce(r.end_date, '9999-12-31') AS DATE)
      AND (coalesce(len(r.days), 0) = 0 OR list_contains(r.days, isodow(day)::VARCHAR))
      AND list_contains(exceptions, day::VARCHAR) IS NOT TRUE
)
SELECT id, ends[1] AS starts_at, ends[2] AS ends_at FROM recurring
UNION
SELECT id, make_timestamp(a.t * 1000000), make_timestamp(b.t * 1000000)
FROM (SELECT id, string_split(unnest(schedule.intervals), '/') AS parts FROM last_rows)
JOIN iso_times a ON a.text = parts[1] JOIN iso_times b ON b.text = parts[2]
WHERE len(parts) = 2 AND b.t > a.t AND strftime(timezone('America/Los_Angeles', to_timestamp(a.t)), '%Y-%m') = '2024-11'

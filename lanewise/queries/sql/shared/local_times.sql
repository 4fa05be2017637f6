-- The epoch second of every valid detector time. DuckDB takes the second pass of a repeated hour, so the offset of
-- two hours earlier is tried first.
SELECT time, epoch(CASE WHEN timezone('America/Los_Angeles', early) = wall THEN early
                        ELSE timezone('America/Los_Angeles', wall) END)::BIGINT AS t
FROM (
    SELECT time, try_strptime(time, '%m/%d/%Y %H:%M:%S') AS wall,
           to_timestamp(epoch(timezone('America/Los_Angeles', wall - INTERVAL 2 HOUR)) + 7200) AS early
    FROM (SELECT time FROM readings UNION SELECT split_part(line, ',', 1) FROM detector_lines)
    WHERE regexp_full_match(time, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?') AND time NOT LIKE '%/0000 %'
)

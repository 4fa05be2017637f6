-- uses: timed_incidents, nearby, vocabulary
SELECT segment_id, window_end, event_type, weight * (exp(-(window_end - t) / 1800) + exp(-miles / 5)) AS score
FROM (
    SELECT DISTINCT segment_id, event_type, t, miles,
           [1, 2, 3, 4, 1][list_position(known_severities, severity)] AS weight,
           unnest(generate_series((t // $period + 1) * $period, t + $size, $period)) AS window_end
    FROM timed_incidents JOIN nearby USING (latitude, longitude), vocabulary
    WHERE list_contains(known_types, event_type) AND list_contains(known_severities, severity)
)
QUALIFY row_number() OVER (PARTITION BY segment_id, window_end ORDER BY score DESC, event_type DESC) = 1

-- uses: speeds, segments, turns
WITH RECURSIVE costs AS (
    SELECT segment_id, avg(60 * length / coalesce(speed, 60)) AS cost FROM segments LEFT JOIN speeds USING (segment_id)
    GROUP BY ALL
), routes AS (
    SELECT [segment_id] AS path, cost AS minutes FROM costs
    UNION ALL
    SELECT path || [follower], minutes + cost
    FROM routes JOIN turns ON turns.segment_id = path[-1] JOIN costs ON costs.segment_id = follower
    WHERE minutes + cost <= 30 AND NOT list_contains(path, follower)
)
SELECT path[1] AS from_segment_id, path[-1] AS to_segment_id, min(minutes) AS minutes FROM routes WHERE len(path) > 1
GROUP BY ALL

-- uses: speeds, segments, turns
WITH RECURSIVE cells AS (
    SELECT segment_id, timestamp, speed, length, row_number() OVER (ORDER BY timestamp, segment_id) AS cell
    FROM speeds JOIN segments USING (segment_id) WHERE speed < 40
), forward AS (
    SELECT a.cell AS one, b.cell AS other FROM cells a JOIN cells b ON a.segment_id = b.segment_id
           AND a.timestamp + 300 = b.timestamp
    UNION ALL
    SELECT a.cell, b.cell FROM cells a JOIN turns USING (segment_id) JOIN cells b ON follower = b.segment_id
           AND a.timestamp = b.timestamp
), touching AS (
    SELECT one, other FROM forward UNION SELECT other, one FROM forward
), reached AS (
    SELECT cell, cell AS seed FROM cells ANTI JOIN touching ON one = cell AND other < cell
    UNION
    SELECT other, seed FROM reached JOIN touching ON one = cell AND other > seed
)
SELECT min(timestamp) AS first_timestamp, arg_min(segment_id, cell) AS origin_segment_id,
       max(timestamp) AS last_timestamp,
       count(*) AS n_cells, count(DISTINCT segment_id) AS n_segments, min(speed) AS min_speed,
       sum(length / 12) AS mile_hours
FROM cells JOIN (SELECT cell, min(seed) AS region FROM reached GROUP BY cell) USING (cell) GROUP BY region

-- uses: segments
SELECT a.segment_id, b.segment_id AS follower
FROM segments a JOIN segments b ON a.end_point = b.start_point AND a.segment_id <> b.segment_id

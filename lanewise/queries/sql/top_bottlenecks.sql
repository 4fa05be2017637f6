-- uses: speeds, turns
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, segment_id))::INT AS rank, segment_id,
       count(*) AS n_active, min(speed) AS min_speed
FROM (SELECT DISTINCT a.wall::DATE AS day, a.segment_id, a.timestamp, a.speed
      FROM speeds a JOIN turns USING (segment_id) JOIN speeds b ON b.segment_id = follower AND b.timestamp = a.timestamp
      WHERE a.speed < 40 AND b.speed >= a.speed + 20)
GROUP BY day, segment_id QUALIFY rank <= 10

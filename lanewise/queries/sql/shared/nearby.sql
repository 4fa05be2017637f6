-- uses: positions, segments
-- Every point with each segment within ten miles.
SELECT p.latitude, p.longitude, s.segment_id,
       2 * 6371008.8 * asin(least(list_distance(p.xyz, s.xyz) / (2 * 6371008.8), 1)) / 1609.344 AS miles
FROM positions p JOIN (SELECT segment_id, xyz FROM segments JOIN positions USING (latitude, longitude)) s
  ON p.xyz[3] BETWEEN s.xyz[3] - 17000 AND s.xyz[3] + 17000
WHERE miles <= 10

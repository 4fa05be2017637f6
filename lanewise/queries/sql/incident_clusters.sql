-- uses: first_reports, positions
WITH RECURSIVE placed AS (
    SELECT id, t, xyz FROM first_reports JOIN positions USING (latitude, longitude)
), links AS (
    SELECT a.id AS one, b.id AS other, b.t FROM placed a JOIN placed b ON b.t BETWEEN a.t - 1800 AND a.t + 1800
    WHERE 2 * 6371008.8 * asin(least(list_distance(a.xyz, b.xyz) / (2 * 6371008.8), 1)) <= 1609.344
), reached AS (
    SELECT id, t AS own_t, id AS member, t AS member_t FROM placed
    UNION SELECT id, own_t, other, t FROM reached JOIN links ON one = member
)
SELECT id, first(member ORDER BY member_t, member) AS cluster_id, count(*) AS cluster_size,
       own_t - min(member_t) AS seconds_after
FROM reached GROUP BY id, own_t

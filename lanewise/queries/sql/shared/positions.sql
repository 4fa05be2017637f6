-- uses: timed_incidents, segments
-- Earth-centred WGS-84 coordinates of every point in use.
SELECT latitude, longitude,
       6378137 / sqrt(1 - 6.6943799901413165e-3 * sin(radians(latitude)) ^ 2) AS normal,
       [normal * cos(radians(latitude)) * cos(radians(longitude)),
        normal * cos(radians(latitude)) * sin(radians(longitude)),
        normal * (1 - 6.6943799901413165e-3) * sin(radians(latitude))] AS xyz
FROM (SELECT latitude, longitude FROM timed_incidents WHERE located UNION SELECT latitude, longitude FROM segments)

-- uses: iso_times
SELECT incidents.*, t,
       coalesce(len(geography_point.coordinates) = 2 AND abs(geography_point.coordinates[1]) <= 180
                AND abs(geography_point.coordinates[2]) <= 90, false) AS located,
       if(located, geography_point.coordinates[2], NULL) AS latitude,
       if(located, geography_point.coordinates[1], NULL) AS longitude
FROM incidents LEFT JOIN iso_times ON created = text
WHERE $counted

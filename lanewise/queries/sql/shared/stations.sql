-- uses: all_stations
SELECT * FROM all_stations WHERE version = $version

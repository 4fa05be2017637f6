-- uses: station_speeds
SELECT * EXCLUDE (length) FROM station_speeds

-- uses: window_speeds
SELECT * FROM window_speeds

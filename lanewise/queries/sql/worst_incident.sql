-- uses: window_incidents
SELECT * FROM window_incidents

-- uses: window_weather
SELECT * FROM window_weather

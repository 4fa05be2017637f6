-- uses: timed_weather
WITH kept AS (
    SELECT *, timezone('America/Los_Angeles', to_timestamp(t))::DATE AS day FROM timed_weather WHERE t IS NOT NULL
           AND name <> ''
    QUALIFY row_number() OVER (PARTITION BY name, dt ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT name, day, count(*) AS n_reports, min(k.main.temp) AS min_temp, max(k.main.temp) AS max_temp,
       min(visibility) AS min_visibility, max(wind.speed) AS max_wind, max(rain.last_1h) AS max_rain,
       first(condition ORDER BY frequency DESC, condition) AS usual_condition
FROM (SELECT *, count(condition) OVER (PARTITION BY name, day, condition) AS frequency FROM kept) k GROUP BY ALL

SELECT * FROM (SELECT *, if(dt BETWEEN 0 AND 4294967295, dt, NULL) AS t, weather[1].main AS condition
       FROM weather_reports)
WHERE $counted

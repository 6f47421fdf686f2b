SELECT city, rel_day, avg(pm25_ugm3) AS pm25_mean, avg(air_temp_c) AS temp_mean, avg(rh_pct) AS rh_mean,
       avg(wind_speed_ms) AS wind_mean
FROM grid GROUP BY ALL

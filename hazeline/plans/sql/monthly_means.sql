SELECT city, strftime(obs_date, '%Y-%m') AS year_month, avg(pm25_ugm3) AS pm25_mean, avg(pm10_ugm3) AS pm10_mean,
       avg(air_temp_c) AS temp_mean, avg(rh_pct) AS rh_mean, avg(wind_speed_ms) AS wind_mean
FROM station_days GROUP BY ALL

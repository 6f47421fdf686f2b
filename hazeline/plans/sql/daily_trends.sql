SELECT *, avg(pm25_mean) OVER (PARTITION BY city ORDER BY obs_date RANGE INTERVAL 6 DAYS PRECEDING) AS pm25_roll7
FROM (SELECT city, obs_date, avg(pm25_ugm3) AS pm25_mean, avg(air_temp_c) AS temp_mean, avg(rh_pct) AS rh_mean,
             avg(wind_speed_ms) AS wind_mean
      FROM station_days GROUP BY ALL)

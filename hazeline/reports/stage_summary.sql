-- Average pollution and weather under each of a city's stages.
SELECT city,
       active_stage,
       count(*) AS n_station_days,
       count(pm25_ugm3) AS n_pm25_obs,
       rounded(avg(pm25_ugm3), 1) AS pm25_mean,
       rounded(avg(pm10_ugm3), 1) AS pm10_mean,
       rounded(avg(wind_speed_ms), 2) AS wind_mean,
       rounded(avg(air_temp_c), 1) AS temp_mean,
       rounded(avg(rh_pct), 1) AS rh_mean
FROM staged_readings
GROUP BY city, active_stage

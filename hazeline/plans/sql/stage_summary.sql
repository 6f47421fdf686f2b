SELECT city, active_stage, count(*) AS n_station_days, count(pm25_ugm3) AS n_pm25_obs,
       round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean,
       round(avg(pm10_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm10_mean,
       round(avg(wind_speed_ms)::DECIMAL(38, 9), 2)::DOUBLE AS wind_mean,
       round(avg(air_temp_c)::DECIMAL(38, 9), 1)::DOUBLE AS temp_mean,
       round(avg(rh_pct)::DECIMAL(38, 9), 1)::DOUBLE AS rh_mean
FROM staged GROUP BY ALL

SELECT city, season, active_stage, count(*) AS n_station_days, count(wind_speed_ms) AS n_wind_obs,
       round(avg(wind_speed_ms)::DECIMAL(38, 9), 2)::DOUBLE AS wind_mean,
       round(min(wind_speed_ms)::DECIMAL(38, 9), 2)::DOUBLE AS wind_min,
       round(max(wind_speed_ms)::DECIMAL(38, 9), 2)::DOUBLE AS wind_max,
       round(avg(air_temp_c)::DECIMAL(38, 9), 1)::DOUBLE AS temp_mean,
       round(avg(rh_pct)::DECIMAL(38, 9), 1)::DOUBLE AS rh_mean
FROM staged GROUP BY ALL

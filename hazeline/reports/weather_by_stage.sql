-- The weather under each stage, to see how far it confounds a comparison of stages.
SELECT city,
       season,
       active_stage,
       count(*) AS n_station_days,
       count(wind_speed_ms) AS n_wind_obs,
       rounded(avg(wind_speed_ms), 2) AS wind_mean,
       rounded(min(wind_speed_ms), 2) AS wind_min,
       rounded(max(wind_speed_ms), 2) AS wind_max,
       rounded(avg(air_temp_c), 1) AS temp_mean,
       rounded(avg(rh_pct), 1) AS rh_mean
FROM staged_readings
GROUP BY city, season, active_stage

SELECT station_id, r.city, station_name, geographic_role, obs_date, file_year, month(obs_date)::INT AS month_no,
       strftime(obs_date, '%Y-%m') AS year_month, dayofweek(obs_date)::INT AS dow, study_season AS season,
       (study_season IS NOT NULL)::INT AS in_season, if(study_season IS NULL, NULL, stage) AS active_stage,
       pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct, wind_speed_ms, wind_dir_deg
FROM readings AS r JOIN state USING (city, obs_date) JOIN stations USING (station_id)

SELECT source_file, count(*) AS n_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
       sum(6 - list_count([pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct, wind_speed_ms, wind_dir_deg]))::BIGINT
           AS missing_cells,
       min(pm25_ugm3) AS pm25_min, max(pm25_ugm3) AS pm25_max
FROM station_days GROUP BY ALL

SELECT station_id, file_year, count(*) AS n_days,
       round((100 * avg((pm25_ugm3 IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS pm25_null_pct,
       round((100 * avg((pm10_ugm3 IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS pm10_null_pct,
       round((100 * avg((air_temp_c IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS temp_null_pct,
       round((100 * avg((rh_pct IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS rh_null_pct,
       round((100 * avg((wind_speed_ms IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS wind_null_pct,
       round((100 * avg((wind_dir_deg IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS wind_dir_null_pct
FROM station_days GROUP BY ALL

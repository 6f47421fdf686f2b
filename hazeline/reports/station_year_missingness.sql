-- The share of each measure that a station-year lacks.
SELECT station_id,
       file_year,
       count(*) AS n_days,
       rounded(100 * count_if(pm25_ugm3 IS NULL) / count(*), 2) AS pm25_null_pct,
       rounded(100 * count_if(pm10_ugm3 IS NULL) / count(*), 2) AS pm10_null_pct,
       rounded(100 * count_if(air_temp_c IS NULL) / count(*), 2) AS temp_null_pct,
       rounded(100 * count_if(rh_pct IS NULL) / count(*), 2) AS rh_null_pct,
       rounded(100 * count_if(wind_speed_ms IS NULL) / count(*), 2) AS wind_null_pct,
       rounded(100 * count_if(wind_dir_deg IS NULL) / count(*), 2) AS wind_dir_null_pct
FROM readings
GROUP BY station_id, file_year

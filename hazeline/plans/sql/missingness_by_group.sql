SELECT city, group_by, group_key, count(*) AS n_rows,
       count(*) - count(pm25_ugm3) AS pm25_nulls, count(*) - count(pm10_ugm3) AS pm10_nulls,
       count(*) - count(air_temp_c) AS temp_nulls, count(*) - count(rh_pct) AS rh_nulls,
       count(*) - count(wind_speed_ms) AS wind_nulls, count(*) - count(wind_dir_deg) AS wind_dir_nulls
FROM (SELECT *, unnest(['station', 'year']) AS group_by, unnest([station_id, file_year::VARCHAR]) AS group_key
      FROM station_days)
GROUP BY ALL

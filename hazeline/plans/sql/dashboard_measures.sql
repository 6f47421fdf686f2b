SELECT *, (SELECT count(*) FROM changes WHERE changes.city = m.city) AS n_events,
       CASE WHEN completeness >= 0.8 THEN 'good' WHEN completeness >= 0.5 THEN 'warning' ELSE 'critical' END AS status,
       if(completeness < 0.5, NULL, pm25_mean) AS pm25_guarded, if(completeness < 0.5, NULL, pm10_mean) AS pm10_guarded
FROM (SELECT city, if(grouping(season) = 1, 'all', coalesce(season, 'off')) AS season_choice,
             coalesce(file_year::VARCHAR, 'all') AS year_choice,
             count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, count(pm25_ugm3) / count(*) AS completeness,
             avg(pm25_ugm3) AS pm25_mean, median(pm25_ugm3) AS pm25_median, max(pm25_ugm3) AS pm25_max,
             avg(pm10_ugm3) AS pm10_mean, median(pm10_ugm3) AS pm10_median, max(pm10_ugm3) AS pm10_max,
             avg(air_temp_c) AS temp_mean, avg(rh_pct) AS rh_mean, avg(wind_speed_ms) AS wind_mean
      FROM readings GROUP BY city, CUBE (season, file_year)) AS m

SELECT city, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, count(DISTINCT file_year) AS n_years,
       count(DISTINCT obs_date) AS n_dates, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date) FILTER (is_event_day = 1) AS n_event_dates,
       sum(6 - list_count([pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct, wind_speed_ms, wind_dir_deg]))::BIGINT
           AS missing_cells,
       count(*) FILTER (pm25_ugm3 < 0) + count(*) FILTER (pm10_ugm3 < 0) + count(*) FILTER (wind_speed_ms < 0)
           + count(*) FILTER (rh_pct NOT BETWEEN 0 AND 100) + count(*) FILTER (air_temp_c NOT BETWEEN -20 AND 60)
           + count(*) FILTER (wind_dir_deg NOT BETWEEN 0 AND 360) AS impossible_values,
       min(station_rows) = max(station_rows) AS balanced
FROM (SELECT *, count(*) OVER (PARTITION BY city, station_id) AS station_rows FROM merged)
GROUP BY city

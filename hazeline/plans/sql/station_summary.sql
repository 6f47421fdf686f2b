SELECT station_id, s.city, station_name, geographic_role, count(*) AS n_station_days, count(pm25_ugm3) AS n_pm25_obs,
       round((100 * count(pm25_ugm3) / count(*))::DECIMAL(38, 9), 1)::DOUBLE AS pm25_completeness_pct,
       round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean,
       round(min(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_min,
       round(max(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_max,
       round(avg(pm10_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm10_mean,
       round(avg(air_temp_c)::DECIMAL(38, 9), 1)::DOUBLE AS temp_mean,
       round(avg(rh_pct)::DECIMAL(38, 9), 1)::DOUBLE AS rh_mean,
       round(avg(wind_speed_ms)::DECIMAL(38, 9), 2)::DOUBLE AS wind_mean
FROM station_days JOIN stations AS s USING (station_id)
GROUP BY ALL

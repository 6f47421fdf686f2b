-- How complete and how polluted each station is, and in what weather.
SELECT station_id, city, station_name, geographic_role, summary.* EXCEPT (station_id)
FROM (
    SELECT station_id,
           count(*) AS n_station_days,
           count(pm25_ugm3) AS n_pm25_obs,
           rounded(100 * count(pm25_ugm3) / count(*), 1) AS pm25_completeness_pct,
           rounded(avg(pm25_ugm3), 1) AS pm25_mean,
           rounded(min(pm25_ugm3), 1) AS pm25_min,
           rounded(max(pm25_ugm3), 1) AS pm25_max,
           rounded(avg(pm10_ugm3), 1) AS pm10_mean,
           rounded(avg(air_temp_c), 1) AS temp_mean,
           rounded(avg(rh_pct), 1) AS rh_mean,
           rounded(avg(wind_speed_ms), 2) AS wind_mean
    FROM readings
    GROUP BY station_id
) AS summary
JOIN station_dimension USING (station_id)

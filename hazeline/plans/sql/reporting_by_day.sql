SELECT city, obs_date, season, active_stage, count(pm25_ugm3) AS n_stations_pm25 FROM staged GROUP BY ALL

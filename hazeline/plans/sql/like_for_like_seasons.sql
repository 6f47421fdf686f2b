SELECT station_id, season, count(pm25_ugm3) AS n_obs, round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean
FROM readings WHERE in_study AND month(obs_date) >= 10 GROUP BY ALL

SELECT station_id, obs_date, pm25_ugm3,
       round((avg(pm25_ugm3) OVER w7)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_roll7,
       round((avg(pm25_ugm3) OVER w30)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_roll30,
       count(pm25_ugm3) OVER w7 AS n_obs_7, count(pm25_ugm3) OVER w30 AS n_obs_30
FROM station_days
WINDOW w7 AS (PARTITION BY station_id ORDER BY obs_date ROWS 6 PRECEDING),
       w30 AS (PARTITION BY station_id ORDER BY obs_date ROWS 29 PRECEDING)

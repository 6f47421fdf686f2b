SELECT station_id, active_stage, count(pm25_ugm3) AS n_obs,
       round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean
FROM staged GROUP BY ALL

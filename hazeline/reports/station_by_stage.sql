-- Average PM2.5 at each station under each stage.
SELECT station_id, active_stage, count(pm25_ugm3) AS n_obs, rounded(avg(pm25_ugm3), 1) AS pm25_mean
FROM staged_readings
GROUP BY station_id, active_stage

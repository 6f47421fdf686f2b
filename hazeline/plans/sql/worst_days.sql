SELECT station_id, obs_date, pm25_ugm3, (rank() OVER (PARTITION BY station_id ORDER BY pm25_ugm3 DESC))::INT AS day_rank
FROM station_days WHERE pm25_ugm3 IS NOT NULL QUALIFY day_rank <= 10

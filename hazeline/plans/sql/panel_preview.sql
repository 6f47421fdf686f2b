SELECT *, (row_number() OVER (PARTITION BY city ORDER BY station_id, obs_date))::INT AS place
FROM station_days QUALIFY place <= 5

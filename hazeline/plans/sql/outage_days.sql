SELECT city, station_id, obs_date, bool_and(count(value) = 0) OVER (PARTITION BY city, obs_date) AS city_wide
FROM reading_values GROUP BY city, station_id, obs_date QUALIFY count(value) = 0

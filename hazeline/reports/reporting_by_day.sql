-- Each in-season day's stage, and how many stations stand behind its PM2.5.
SELECT city, obs_date, season, active_stage, count(pm25_ugm3) AS n_stations_pm25
FROM staged_readings
GROUP BY ALL

-- Seasons compared on October to December only, since the data ends in mid-season.
SELECT station_id, season, count(pm25_ugm3) AS n_obs, rounded(avg(pm25_ugm3), 1) AS pm25_mean
FROM season_readings
WHERE quarter(obs_date) = 4
GROUP BY station_id, season

-- Each station's PM2.5 month by month. Seasons begin and end with a month.
SELECT station_id,
       date_format(trunc(obs_date, 'month'), 'yyyy-MM') AS year_month,
       season,
       int(season IS NOT NULL) AS in_season,
       count(pm25_ugm3) AS n_obs,
       rounded(avg(pm25_ugm3), 1) AS pm25_mean
FROM readings
GROUP BY station_id, trunc(obs_date, 'month'), season

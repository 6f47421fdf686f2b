SELECT station_id, strftime(obs_date, '%Y-%m') AS year_month, study_season AS season,
       (study_season IS NOT NULL)::INT AS in_season, count(pm25_ugm3) AS n_obs,
       round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean
FROM readings GROUP BY ALL

SELECT *, (rank() OVER (PARTITION BY city, season ORDER BY pm25_mean DESC NULLS LAST))::INT AS rank_dirtiest
FROM (SELECT city, study_season AS season, station_id, count(pm25_ugm3) AS n_obs,
             round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean
      FROM readings WHERE study_season IS NOT NULL GROUP BY ALL)

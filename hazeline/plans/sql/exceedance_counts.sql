SELECT station_id, season, count(pm25_ugm3) AS n_obs, count(*) FILTER (pm25_ugm3 > 60) AS days_gt_60,
       count(*) FILTER (pm25_ugm3 > 120) AS days_gt_120, count(*) FILTER (pm25_ugm3 > 250) AS days_gt_250,
       round((100 * avg((pm25_ugm3 > 120)::INT))::DECIMAL(38, 9), 1)::DOUBLE AS pct_days_gt_120
FROM readings WHERE study_season IS NOT NULL GROUP BY ALL

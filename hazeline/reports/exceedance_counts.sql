-- How many days of a season each station spent above 60, 120 and 250 µg/m³ of PM2.5.
SELECT station_id,
       season,
       count(pm25_ugm3) AS n_obs,
       count_if(pm25_ugm3 > 60) AS days_gt_60,
       count_if(pm25_ugm3 > 120) AS days_gt_120,
       count_if(pm25_ugm3 > 250) AS days_gt_250,
       rounded(try_divide(100 * count_if(pm25_ugm3 > 120), count(pm25_ugm3)), 1) AS pct_days_gt_120
FROM season_readings
GROUP BY station_id, season

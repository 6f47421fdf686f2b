-- PM2.5 smoothed over each station's last 7 and 30 rows.
SELECT station_id,
       obs_date,
       pm25_ugm3,
       rounded(week_mean, 1) AS pm25_roll7,
       rounded(month_mean, 1) AS pm25_roll30,
       n_obs_7,
       n_obs_30
FROM (
    SELECT *,
           avg(pm25_ugm3) OVER last_week AS week_mean,
           avg(pm25_ugm3) OVER last_month AS month_mean,
           count(pm25_ugm3) OVER last_week AS n_obs_7,
           count(pm25_ugm3) OVER last_month AS n_obs_30
    FROM readings
    WINDOW last_week AS (PARTITION BY station_id ORDER BY obs_date ROWS 6 PRECEDING),
           last_month AS (PARTITION BY station_id ORDER BY obs_date ROWS 29 PRECEDING)
)

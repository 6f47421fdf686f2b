-- PM2.5 coverage by station and month, to tell which monthly means can be trusted.
SELECT station_id,
       date_format(trunc(obs_date, 'month'), 'yyyy-MM') AS year_month,
       count(*) AS calendar_days,
       count(pm25_ugm3) AS pm25_days,
       rounded(100 * count(pm25_ugm3) / count(*), 0) AS pm25_coverage_pct
FROM readings
GROUP BY station_id, trunc(obs_date, 'month')

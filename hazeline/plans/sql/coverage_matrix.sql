SELECT station_id, strftime(obs_date, '%Y-%m') AS year_month, count(*) AS calendar_days, count(pm25_ugm3) AS pm25_days,
       round((100 * count(pm25_ugm3) / count(*))::DECIMAL(38, 9), 0)::DOUBLE AS pm25_coverage_pct
FROM station_days GROUP BY ALL

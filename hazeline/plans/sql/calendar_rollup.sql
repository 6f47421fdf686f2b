SELECT city, drill_level, period, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(pm25_ugm3) / count(*) AS completeness, avg(pm25_ugm3) AS pm25_mean, max(pm25_ugm3) AS pm25_max
FROM (SELECT *, unnest(['all', 'year', 'quarter', 'month', 'day', 'season']) AS drill_level,
             unnest(['all', strftime(obs_date, '%Y'), year(obs_date) || '-Q' || quarter(obs_date),
                     strftime(obs_date, '%Y-%m'), obs_date::VARCHAR, season]) AS period
      FROM readings)
WHERE period IS NOT NULL GROUP BY ALL

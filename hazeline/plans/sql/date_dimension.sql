SELECT obs_date, year(obs_date)::INT AS cal_year, quarter(obs_date)::INT AS quarter_no,
       'Qtr ' || quarter_no AS quarter_label,
       month(obs_date)::INT AS month_no, monthname(obs_date) AS month_name, strftime(obs_date, '%Y-%m') AS year_month,
       day(obs_date)::INT AS day_no, dayofweek(obs_date)::INT AS dow, dayname(obs_date) AS day_name,
       CASE WHEN month_no >= 10 THEN printf('%d-%02d', cal_year, (cal_year + 1) % 100)
            WHEN month_no <= 2 THEN printf('%d-%02d', cal_year - 1, cal_year % 100) END AS season,
       (season IS NOT NULL)::INT AS in_season, obs_date IN (SELECT obs_date FROM station_days) AS has_rows
FROM (SELECT unnest(generate_series(make_date(year(min(obs_date)), 1, 1), make_date(year(max(obs_date)), 12, 31),
                                    INTERVAL 1 DAY))::DATE AS obs_date
      FROM station_days)

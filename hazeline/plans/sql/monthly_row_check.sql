SELECT * EXCLUDE (n), days_in_month * n AS expected_rows, observed_rows = days_in_month * n AS matches_expected
FROM (SELECT city, strftime(obs_date, '%Y-%m') AS year_month, count(*) AS observed_rows,
             day(last_day(obs_date))::INT AS days_in_month
      FROM station_days GROUP BY ALL)
JOIN (SELECT city, count(DISTINCT station_id) AS n FROM station_days GROUP BY ALL) USING (city)

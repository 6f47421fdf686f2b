SELECT DISTINCT obs_date, year(obs_date)::INT AS cal_year, month(obs_date)::INT AS month_no,
       strftime(obs_date, '%Y-%m') AS year_month, day(obs_date)::INT AS day_no, dayofweek(obs_date)::INT AS dow,
       study_season AS season, (study_season IS NOT NULL)::INT AS in_season
FROM readings

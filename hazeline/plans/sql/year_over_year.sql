SELECT city, month(obs_date)::INT AS month_no, measure,
       avg(value) FILTER (file_year = 2022) AS mean_2022, avg(value) FILTER (file_year = 2023) AS mean_2023
FROM reading_values WHERE measure IN ('pm25_ugm3', 'pm10_ugm3') GROUP BY ALL

SELECT city, measure, period, count(value) AS n_values,
       round(avg(value)::DECIMAL(38, 9), 2)::DOUBLE AS mean,
       round(median(value)::DECIMAL(38, 9), 2)::DOUBLE AS median,
       round(stddev_samp(value)::DECIMAL(38, 9), 2)::DOUBLE AS std
FROM grid_values WHERE measure IN ('pm25_ugm3', 'pm10_ugm3') GROUP BY ALL

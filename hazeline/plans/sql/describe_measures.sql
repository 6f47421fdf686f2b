SELECT measure, count(value) AS n_values,
       round(avg(value)::DECIMAL(38, 9), 2)::DOUBLE AS mean,
       round(stddev_samp(value)::DECIMAL(38, 9), 2)::DOUBLE AS std,
       round(min(value)::DECIMAL(38, 9), 2)::DOUBLE AS min_value,
       round(quantile_cont(value, 0.25)::DECIMAL(38, 9), 2)::DOUBLE AS p25,
       round(median(value)::DECIMAL(38, 9), 2)::DOUBLE AS median,
       round(quantile_cont(value, 0.75)::DECIMAL(38, 9), 2)::DOUBLE AS p75,
       round(max(value)::DECIMAL(38, 9), 2)::DOUBLE AS max_value
FROM measures LEFT JOIN reading_values USING (measure) GROUP BY ALL

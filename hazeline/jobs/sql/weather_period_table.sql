SELECT city, measure,
       count(value) FILTER (rel_day < 0) AS pre_count,
       round((avg(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_mean,
       round((median(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_median,
       round((stddev_samp(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_std,
       count(value) FILTER (rel_day = 0) AS event_count,
       round((avg(value) FILTER (rel_day = 0))::DECIMAL(38, 9), 2)::DOUBLE AS event_mean,
       round((median(value) FILTER (rel_day = 0))::DECIMAL(38, 9), 2)::DOUBLE AS event_median,
       round((stddev_samp(value) FILTER (rel_day = 0))::DECIMAL(38, 9), 2)::DOUBLE AS event_std,
       count(value) FILTER (rel_day > 0) AS post_count,
       round((avg(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_mean,
       round((median(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_median,
       round((stddev_samp(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_std
FROM grid_values WHERE measure IN ('air_temp_c', 'rh_pct', 'wind_speed_ms') GROUP BY ALL

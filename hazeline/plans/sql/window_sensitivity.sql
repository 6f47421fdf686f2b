SELECT city, half_width, measure, count(*) AS total_rows,
       count(value) FILTER (rel_day < 0) AS pre_count,
       round((avg(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_mean,
       round((median(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_median,
       round((stddev_samp(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_std,
       count(value) FILTER (rel_day > 0) AS post_count,
       round((avg(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_mean,
       round((median(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_median,
       round((stddev_samp(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_std
FROM wide_grid_values JOIN (VALUES (5), (7), (10)) AS widths (half_width) ON abs(rel_day) <= half_width
WHERE measure IN ('pm25_ugm3', 'air_temp_c', 'rh_pct', 'wind_speed_ms') GROUP BY ALL

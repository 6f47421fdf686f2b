SELECT city, period, measure, count(*) AS n_values, q1, median(value) AS median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low, greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
             greatest(q1 - value, value - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM grid_values WHERE value IS NOT NULL AND measure IN ('air_temp_c', 'rh_pct', 'wind_speed_ms')
      WINDOW box AS (PARTITION BY city, period, measure))
GROUP BY city, period, measure, q1, q3

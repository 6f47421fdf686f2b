SELECT city, group_by, group_key, measure, count(*) AS n_values, q1, median(value) AS median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low, greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
             greatest(q1 - value, value - q3) <= 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM (SELECT city, measure, value, unnest(['all', 'station', 'month']) AS group_by,
                   unnest(['all', station_id, strftime(obs_date, '%m')]) AS group_key
            FROM reading_values WHERE value IS NOT NULL)
      WINDOW box AS (PARTITION BY city, group_by, group_key, measure))
GROUP BY city, group_by, group_key, measure, q1, q3

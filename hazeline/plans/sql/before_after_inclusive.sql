SELECT city, event_id, station_id, measure, n_before, n_after,
       round(mean_0::DECIMAL(38, 9), 1)::DOUBLE AS mean_before,
       round(mean_1::DECIMAL(38, 9), 1)::DOUBLE AS mean_after,
       round((mean_1 - mean_0)::DECIMAL(38, 9), 1)::DOUBLE AS mean_delta,
       round(median_0::DECIMAL(38, 9), 1)::DOUBLE AS median_before,
       round(median_1::DECIMAL(38, 9), 1)::DOUBLE AS median_after,
       round((median_1 - median_0)::DECIMAL(38, 9), 1)::DOUBLE AS median_delta
FROM (SELECT city, event_id, station_id, measure,
             count(value) FILTER (rel_day < 0) AS n_before, count(value) FILTER (rel_day >= 0) AS n_after,
             avg(value) FILTER (rel_day < 0) AS mean_0, avg(value) FILTER (rel_day >= 0) AS mean_1,
             median(value) FILTER (rel_day < 0) AS median_0, median(value) FILTER (rel_day >= 0) AS median_1
      FROM (SELECT *, unnest(['pm25_ugm3', 'pm10_ugm3']) AS measure, unnest([pm25_ugm3, pm10_ugm3]) AS value
            FROM pairs WHERE abs(rel_day) <= 7)
      GROUP BY ALL)

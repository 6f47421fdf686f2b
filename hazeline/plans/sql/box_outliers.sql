SELECT city, station_id, obs_date, measure, value,
       q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
FROM reading_values
JOIN (SELECT city, station_id, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM reading_values GROUP BY ALL) USING (city, station_id, measure)
WHERE measure IN ('pm25_ugm3', 'pm10_ugm3') AND value NOT BETWEEN low_fence AND high_fence

SELECT *, (dense_rank() OVER (ORDER BY pm25_mean DESC NULLS LAST))::INT AS station_rank
FROM (SELECT station_id, count(*) AS n_rows, round(avg(pm25_ugm3)::DECIMAL(38, 9), 6)::DOUBLE AS pm25_mean
      FROM readings JOIN typed_stations USING (station_id)
      WHERE season IN ('2022-23', '2023-24') AND file_year = 2023 AND selected = 1 GROUP BY ALL)

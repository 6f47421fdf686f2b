SELECT CASE grouping(c, r, s) WHEN 0 THEN 'station' WHEN 1 THEN 'role' WHEN 3 THEN 'city' ELSE 'network' END
           AS drill_level,
       coalesce(c, 'all') AS city, coalesce(r, 'all') AS geographic_role, coalesce(s, 'all') AS station_id,
       count(*) AS n_rows, count(v) / count(*) AS completeness,
       avg(v) AS pm25_mean, median(v) AS pm25_median, max(v) AS pm25_max
FROM (SELECT d.city AS c, coalesce(geographic_role, 'unknown') AS r, station_id AS s, pm25_ugm3 AS v
      FROM station_days AS d LEFT JOIN stations USING (station_id))
GROUP BY ROLLUP (c, r, s) HAVING count(*) > 0

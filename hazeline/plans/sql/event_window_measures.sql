SELECT coalesce(event_direction, 'unknown') AS event_direction, coalesce(geographic_role, 'unknown') AS geographic_role,
       count(*) AS n_cells,
       avg(pm25_ugm3) FILTER (rel_day < 0) AS pm25_pre, avg(pm25_ugm3) FILTER (rel_day > 0) AS pm25_post,
       avg(pm10_ugm3) FILTER (rel_day < 0) AS pm10_pre, avg(pm10_ugm3) FILTER (rel_day > 0) AS pm10_post
FROM grid LEFT JOIN stations USING (station_id) GROUP BY ALL

SELECT city, event_id, event_direction,
       round(earlier::DECIMAL(38, 9), 1)::DOUBLE AS pm25_before,
       round(later::DECIMAL(38, 9), 1)::DOUBLE AS pm25_after,
       round((later - earlier)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_delta,
       round(pm25_after - pm25_before, 1) AS shown_delta
FROM (SELECT city, event_id, event_direction,
             avg(pm25_ugm3) FILTER (rel_day < 0) AS earlier, avg(pm25_ugm3) FILTER (rel_day > 0) AS later
      FROM pairs WHERE abs(rel_day) BETWEEN 1 AND 7 GROUP BY ALL)

SELECT city, event_id, rel_day, count(pm25_ugm3) AS n_stations_reporting,
       round(avg(pm25_ugm3)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_mean
FROM pairs WHERE abs(rel_day) <= 14 GROUP BY ALL

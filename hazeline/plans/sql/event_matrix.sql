SELECT city, rel_day, list(event_id ORDER BY event_id) AS event_ids,
       list(round(mean::DECIMAL(38, 9), 1)::DOUBLE ORDER BY event_id) AS pm25_means,
       round((max(mean) - min(mean))::DECIMAL(38, 9), 1)::DOUBLE AS spread
FROM (SELECT city, rel_day, event_id, avg(pm25_ugm3) AS mean FROM grid GROUP BY ALL)
GROUP BY ALL

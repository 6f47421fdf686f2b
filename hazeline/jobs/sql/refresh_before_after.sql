SELECT city, event_id, station_id, count(update_id) AS n_updated_days,
       round((avg(stored) FILTER (obs_date > effective_date)
           - avg(stored) FILTER (obs_date < effective_date))::DECIMAL(38, 9), 1)::DOUBLE
           AS old_delta,
       round((avg(fresh) FILTER (obs_date > effective_date)
           - avg(fresh) FILTER (obs_date < effective_date))::DECIMAL(38, 9), 1)::DOUBLE
           AS new_delta
FROM (SELECT station_id, obs_date, coalesce(d.city, u.city) AS city, update_id, d.pm25_ugm3 AS stored,
             if(update_id IS NULL, d.pm25_ugm3, u.pm25_ugm3) AS fresh
      FROM station_days AS d FULL JOIN current_updates AS u USING (station_id, obs_date))
JOIN changes USING (city)
WHERE abs(obs_date - effective_date) BETWEEN 1 AND 7
GROUP BY ALL HAVING n_updated_days > 0

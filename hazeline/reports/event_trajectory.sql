-- The city's PM2.5 on each of the 14 days either side of an event.
SELECT city,
       event_id,
       rel_day,
       count(pm25_ugm3) AS n_stations_reporting,
       rounded(avg(pm25_ugm3), 1) AS pm25_mean
FROM fortnight_windows
GROUP BY city, event_id, rel_day

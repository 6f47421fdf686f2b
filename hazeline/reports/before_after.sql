-- How each station's PM2.5 changed from the week before an event to the week after.
SELECT * EXCEPT (earlier, later),
       rounded(earlier, 1) AS pm25_before,
       rounded(later, 1) AS pm25_after,
       rounded(later - earlier, 1) AS pm25_delta
FROM (
    SELECT city, event_id, event_direction, stage_from, stage_to, station_id,
           avg(pm25_ugm3) FILTER (WHERE rel_day < 0) AS earlier,
           avg(pm25_ugm3) FILTER (WHERE rel_day > 0) AS later
    FROM week_windows
    WHERE rel_day != 0
    GROUP BY ALL
)

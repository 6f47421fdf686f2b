SELECT city, label, value, count(*) AS n_rows
FROM (SELECT city, is_event_day, unnest(['station', 'event_date', 'year', 'season', 'stage']) AS label,
             unnest([station_id, obs_date::VARCHAR, file_year::VARCHAR, season, stage::VARCHAR]) AS value
      FROM merged)
WHERE label != 'event_date' OR is_event_day = 1 GROUP BY ALL

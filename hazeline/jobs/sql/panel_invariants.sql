WITH cities AS (
    SELECT city, (SELECT count(*) FROM stations WHERE stations.city = c.city) AS s
    FROM (SELECT DISTINCT city FROM station_days) AS c
),
breaches (city, check_name) AS (
    SELECT city, 'station_unbalanced' FROM station_days GROUP BY city, station_id HAVING count(*) != 730
    UNION ALL
    SELECT city, 'date_unbalanced' FROM station_days JOIN cities USING (city)
    GROUP BY city, obs_date, s HAVING count(*) != s
    UNION ALL
    SELECT city, 'unknown_station'
    FROM (SELECT city, station_id FROM station_days EXCEPT SELECT city, station_id FROM stations)
    UNION ALL
    SELECT city, 'station_without_rows' FROM stations ANTI JOIN station_days USING (city, station_id)
    UNION ALL
    SELECT city, 'year_mismatch' FROM station_days WHERE file_year != year(obs_date)
    UNION ALL
    SELECT city, 'date_out_of_range' FROM readings WHERE NOT in_study
    UNION ALL
    SELECT city, 'blank_source' FROM station_days WHERE regexp_full_match(source_file, '[\s\pZ]*')
    UNION ALL
    SELECT city, 'event_date_unbalanced'
    FROM state JOIN cities USING (city) LEFT JOIN station_days USING (city, obs_date)
    WHERE in_study AND is_event_day = 1 GROUP BY city, obs_date, s HAVING count(station_id) != s
)
SELECT city, check_name, count(breaches.city) AS violations, count(breaches.city) = 0 AS passed
FROM (SELECT city, unnest(['station_unbalanced', 'date_unbalanced', 'unknown_station', 'station_without_rows',
                           'year_mismatch', 'date_out_of_range', 'blank_source', 'event_date_unbalanced']) AS check_name
      FROM cities)
LEFT JOIN breaches USING (city, check_name) GROUP BY ALL

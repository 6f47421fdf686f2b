WITH members (table_name, station_id, city, day) AS (
    SELECT 'fact_station_day', station_id, city, obs_date FROM station_days
    UNION ALL SELECT 'fact_event_window', station_id, city, obs_date FROM grid
    UNION ALL SELECT 'dim_event', NULL, city, effective_date FROM changes
    UNION ALL SELECT 'dim_date', NULL, NULL, NULL FROM (SELECT DISTINCT city FROM stations), study_days
    UNION ALL SELECT 'dim_station', NULL, NULL, NULL FROM stations
    UNION ALL SELECT 'dim_stage', NULL, NULL, NULL FROM stage_names
)
SELECT table_name, count(members.table_name) AS n_rows,
       count(day) FILTER (station_id NOT IN (SELECT station_id FROM stations) OR city NOT IN (SELECT city FROM stations)
                          OR year(day) NOT IN (2022, 2023)) AS n_orphans
FROM unnest(['fact_station_day', 'fact_event_window', 'dim_event', 'dim_date', 'dim_station', 'dim_stage'])
    AS t (table_name)
LEFT JOIN members USING (table_name) GROUP BY table_name

WITH keyed AS (FROM reading_updates WHERE station_id IS NOT NULL AND obs_date IS NOT NULL)
SELECT *, n_rows = 0 AS passed
FROM (VALUES
    ('null_station', (SELECT count(*) - count(station_id) FROM reading_updates)),
    ('null_date', (SELECT count(*) - count(obs_date) FROM reading_updates)),
    ('unknown_station', (SELECT count(station_id) FROM reading_updates ANTI JOIN stations USING (station_id))),
    ('duplicate_key', (SELECT count(*)
        FROM (FROM keyed QUALIFY count(*) OVER (PARTITION BY station_id, obs_date) > 1))),
    ('surplus_rows', (SELECT count(*) - count(DISTINCT (station_id, obs_date)) FROM keyed)),
    ('already_stored', (SELECT count(*) FROM keyed SEMI JOIN station_days USING (station_id, obs_date)))
) AS rules (rule, n_rows)

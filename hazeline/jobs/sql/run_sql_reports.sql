FROM (VALUES
    ('station_summary', (SELECT count(*) FROM stations SEMI JOIN station_days USING (station_id))),
    ('station_year_missingness', (SELECT count(DISTINCT (station_id, file_year)) FROM station_days)),
    ('monthly_station_mean', (SELECT count(DISTINCT (station_id, last_day(obs_date))) FROM station_days)),
    ('season_rankings', (SELECT count(DISTINCT (city, season, station_id)) FROM staged)),
    ('stage_summary', (SELECT count(DISTINCT (city, active_stage)) FROM staged)),
    ('event_trajectory', (SELECT count(DISTINCT (event_id, rel_day)) FROM pairs WHERE abs(rel_day) <= 14)),
    ('station_by_stage', (SELECT count(DISTINCT (station_id, active_stage)) FROM staged)),
    ('before_after', (SELECT count(*) FROM station_changes)),
    ('weather_by_stage', (SELECT count(DISTINCT (city, season, active_stage)) FROM staged)),
    ('rolling_means', (SELECT count(*) FROM station_days)),
    ('like_for_like_seasons', (SELECT count(DISTINCT (station_id, season)) FROM staged WHERE month(obs_date) >= 10)),
    ('stage_spells', (SELECT count(*) FROM changes)),
    ('reporting_by_day', (SELECT count(DISTINCT (city, obs_date)) FROM staged)),
    ('exceedance_counts', (SELECT count(DISTINCT (station_id, season)) FROM staged)),
    ('coverage_matrix', (SELECT count(DISTINCT (station_id, last_day(obs_date))) FROM station_days))
) AS reports (report, n_rows)

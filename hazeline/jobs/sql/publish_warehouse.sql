WITH loaded AS (FROM readings SEMI JOIN accepted_logs USING (city) SEMI JOIN stations USING (station_id))
SELECT city, version_no, log_id IN (SELECT log_id FROM accepted_logs) AS published,
       (SELECT count(*) FROM stations AS s SEMI JOIN accepted_logs USING (city) WHERE s.city = logs.city) AS n_stations,
       (SELECT count(*) FROM loaded WHERE loaded.city = logs.city) AS n_station_days,
       (SELECT count(*) FROM accepted_events AS e WHERE e.city = logs.city) AS n_events,
       (SELECT count(DISTINCT obs_date) FROM loaded WHERE loaded.city = logs.city AND study_season IS NOT NULL)
           AS n_state_days,
       (SELECT count(*) FROM loaded JOIN accepted_events USING (city)
        WHERE loaded.city = logs.city AND abs(obs_date - effective_on) <= 30) AS n_window_rows
FROM logs WHERE newest

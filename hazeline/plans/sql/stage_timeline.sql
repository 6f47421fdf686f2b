SELECT city, obs_date, stage,
       (SELECT string_agg(printf('%s: Stage %d -> Stage %d', event_id, stage_from, stage_to), '; '
                          ORDER BY row_no, event_id)
        FROM changes WHERE changes.city = state.city AND effective_date = obs_date) AS markers
FROM state WHERE in_study AND city IN (SELECT city FROM stage_events)

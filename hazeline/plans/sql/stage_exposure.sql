SELECT city, stage, stage_label,
       (SELECT count(*) FROM state WHERE state.city = c.city AND state.stage = n.stage AND in_study) AS n_days,
       (SELECT count(*) FROM merged WHERE merged.city = c.city AND merged.stage = n.stage) AS n_rows,
       (SELECT count(*) FROM state WHERE state.city = c.city AND state.stage > 0 AND in_study) AS active_days
FROM (SELECT DISTINCT city FROM station_days) AS c, stage_names AS n

SELECT c.*, stage AS observed, stage IS NOT DISTINCT FROM expected AS passed
FROM (SELECT city, event_id, unnest(['event_day', 'day_before']) AS check_name,
             unnest([effective_date, effective_date - 1]) AS check_date, unnest([stage_to, stage_from]) AS expected
      FROM changes) AS c
LEFT JOIN (FROM state WHERE in_study) AS s ON s.city = c.city AND obs_date = check_date
WHERE check_name = 'event_day' OR in_study

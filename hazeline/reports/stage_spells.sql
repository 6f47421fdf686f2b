-- The days from each stage change to the next. The next date is found among a season's distinct
-- dates, so that no task has to sort a whole log.
WITH days AS (
    SELECT city, season, effective_date,
           max(struct(row_no, event_id)).event_id AS last_of_day,
           lead(effective_date) OVER (PARTITION BY city, season ORDER BY effective_date) AS next_date
    FROM verified_events
    GROUP BY city, season, effective_date
)
SELECT city, event_id, season, effective_date, stage_from, stage_to, event_direction,
       if(event_id = last_of_day, next_date, effective_date) AS next_event_date,
       datediff(coalesce(next_event_date, season_end), effective_date) AS days_stage_active
FROM verified_events
JOIN days USING (city, season, effective_date)

SELECT city, event_id, season, effective_date, stage_from, stage_to, event_direction,
       lead(effective_date) OVER (PARTITION BY city, season ORDER BY effective_date, row_no, event_id)
           AS next_event_date,
       (coalesce(next_event_date,
                 CASE season WHEN '2022-23' THEN DATE '2023-02-28' WHEN '2023-24' THEN DATE '2023-12-31' END)
           - effective_date)::INT AS days_stage_active
FROM changes

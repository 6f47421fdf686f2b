SELECT city, event_id, effective_date, action_type, printf('Stage %d -> Stage %d', stage_from, stage_to) AS transition,
       (SELECT min(stage_label) FROM stage_names WHERE stage = stage_from) AS from_label,
       (SELECT min(stage_label) FROM stage_names WHERE stage = stage_to) AS to_label,
       official_order_title
FROM changes

SELECT city, row_no, signed_on AS order_date, effective_on AS effective_date, f::INT AS stage_from, t::INT AS stage_to,
       nullif(event_id, '') AS event_id, nullif(season, '') AS season, nullif(action_type, '') AS action_type,
       nullif(event_direction, '') AS event_direction, nullif(immediate_effect, '') AS immediate_effect,
       nullif(official_order_title, '') AS official_order_title, nullif(official_source, '') AS official_source,
       nullif(notes, '') AS notes
FROM log_entries JOIN logs USING (log_id)
WHERE newest AND verified = 'Yes' AND effective_on IS NOT NULL AND f IS NOT NULL AND t IS NOT NULL

SELECT city, event_id, effective_date, rel_day, obs_date AS calendar_date, station_id, g.pm25_ugm3, g.pm10_ugm3,
       g.air_temp_c, g.rh_pct, g.wind_speed_ms, g.wind_dir_deg, stage,
       rel_day < 0 AS is_before_event, rel_day = 0 AS is_event_day, rel_day > 0 AS is_after_event
FROM grid AS g LEFT JOIN merged USING (city, station_id, obs_date)

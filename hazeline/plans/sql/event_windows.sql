SELECT city, event_id, season, effective_date, stage_from, stage_to, event_direction, station_id, obs_date, rel_day,
       ['before', 'event_day', 'after'][sign(rel_day) + 2] AS period,
       pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct, wind_speed_ms, wind_dir_deg
FROM pairs

SELECT DISTINCT city, obs_date, season, active_stage FROM staged

SELECT city, visual, point, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       count(pm25_ugm3) / count(*) AS completeness, avg(pm25_ugm3) AS pm25_mean,
       if(completeness >= 0.5, pm25_mean, NULL) AS pm25_guarded, avg(pm10_ugm3) AS pm10_mean,
       avg(air_temp_c) AS temp_mean, avg(rh_pct) AS rh_mean, avg(wind_speed_ms) AS wind_mean
FROM (SELECT *, unnest(['card', 'trend']) AS visual, unnest(['all', obs_date::VARCHAR]) AS point FROM station_days
      UNION ALL BY NAME
      SELECT *, 'event' AS visual, period AS point
      FROM grid SEMI JOIN (FROM changes WHERE action_type = 'escalate') USING (city, event_id)
      WHERE event_direction IN ('activation', 'escalation'))
SEMI JOIN (FROM stations WHERE geographic_role IN ('inner ring', 'outer ring', 'riverside')) USING (station_id)
SEMI JOIN (FROM state SEMI JOIN stations USING (city) WHERE in_study AND season = '2022-23' AND stage BETWEEN 2 AND 4)
    USING (city, obs_date)
GROUP BY city, visual, point

SELECT city, station_id, obs_date AS missing_date,
       NOT EXISTS (FROM station_days AS r WHERE r.city = gaps.city AND r.obs_date = gaps.obs_date) AS city_wide
FROM (FROM (SELECT DISTINCT city, station_id FROM station_days), study_days
      EXCEPT SELECT city, station_id, obs_date FROM station_days) AS gaps

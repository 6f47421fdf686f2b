SELECT * EXCLUDE (file_year, source_file), 'kept' AS origin
FROM station_days ANTI JOIN current_updates USING (station_id, obs_date)
UNION ALL BY NAME
SELECT u.* EXCLUDE (update_id, issued_at, city), coalesce(d.city, u.city) AS city,
       if(d.city IS NULL, 'inserted', 'updated') AS origin
FROM current_updates AS u LEFT JOIN station_days AS d USING (station_id, obs_date)

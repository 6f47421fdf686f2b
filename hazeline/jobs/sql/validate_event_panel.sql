WITH cells AS (
    SELECT city, event_id, rel_day, count(*) AS n_wanted, count(found) AS n_found
    FROM grid LEFT JOIN (SELECT DISTINCT city, event_id, station_id, rel_day, true AS found FROM stored_panel)
        USING (city, event_id, station_id, rel_day)
    GROUP BY ALL
),
counts (city, check_name, expected, observed) AS (
    SELECT city, 'row_count', n_wanted, 0 FROM cells
    UNION ALL SELECT city, 'row_count', 0, 1 FROM stored_panel
    UNION ALL SELECT city, 'cells_filled', n_wanted, n_found FROM cells
    UNION ALL SELECT city, 'events_with_every_offset', 1, sign(min(n_found)) FROM cells GROUP BY city, event_id
    UNION ALL SELECT city, 'days_lacking_a_station', 0, 1 FROM cells WHERE n_found BETWEEN 1 AND n_wanted - 1
    UNION ALL SELECT city, 'duplicate_keys', 0, count(*) - 1 FROM stored_panel
              GROUP BY city, event_id, station_id, rel_day
    UNION ALL SELECT city, 'offsets_out_of_range', 0, 1 FROM stored_panel WHERE abs(rel_day) > 7
    UNION ALL SELECT city, 'rows_of_unknown_events', 0, 1 FROM stored_panel ANTI JOIN changes USING (city, event_id)
    UNION ALL SELECT city, 'rows_of_unknown_stations', 0, 1
              FROM stored_panel ANTI JOIN station_days USING (city, station_id)
    UNION ALL SELECT city, 'windows_on_wrong_dates', 0, 1 FROM stored_panel JOIN changes USING (city, event_id)
              WHERE calendar_date != effective_date + rel_day GROUP BY city, event_id, station_id
)
SELECT city, check_name, coalesce(sum(expected), 0)::BIGINT AS expected, coalesce(sum(observed), 0)::BIGINT AS observed,
       coalesce(sum(counts.expected) = sum(counts.observed), true) AS passed
FROM (SELECT DISTINCT city,
             unnest(['row_count', 'cells_filled', 'events_with_every_offset', 'days_lacking_a_station',
                     'duplicate_keys', 'offsets_out_of_range', 'rows_of_unknown_events', 'rows_of_unknown_stations',
                     'windows_on_wrong_dates']) AS check_name
      FROM counts)
LEFT JOIN counts USING (city, check_name)
GROUP BY city, check_name

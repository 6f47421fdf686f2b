SELECT * EXCLUDE (earlier, later),
       round(earlier::DECIMAL(38, 9), 1)::DOUBLE AS pm25_before,
       round(later::DECIMAL(38, 9), 1)::DOUBLE AS pm25_after,
       round((later - earlier)::DECIMAL(38, 9), 1)::DOUBLE AS pm25_delta
FROM station_changes

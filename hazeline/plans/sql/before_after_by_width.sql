SELECT * EXCLUDE (season, earlier, later),
       round(earlier::DECIMAL(38, 9), 1)::DOUBLE AS mean_before,
       round(later::DECIMAL(38, 9), 1)::DOUBLE AS mean_after,
       mean_delta * max(mean_delta) FILTER (half_width = 7) OVER (PARTITION BY event_id, station_id, measure) < 0
           AS flips
FROM width_changes

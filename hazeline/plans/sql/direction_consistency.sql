SELECT city, group_by, group_key, count(*) FILTER (delta < 0) AS n_fell, count(*) FILTER (delta > 0) AS n_rose,
       count(*) FILTER (delta = 0) AS n_level, count(*) FILTER (delta IS NULL) AS n_unknown
FROM (SELECT city, unnest(['event', 'station']) AS group_by, unnest([event_id, station_id]) AS group_key,
             round((later - earlier)::DECIMAL(38, 9), 1)::DOUBLE AS delta
      FROM station_changes)
GROUP BY ALL

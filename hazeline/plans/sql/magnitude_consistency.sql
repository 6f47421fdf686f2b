SELECT city, measure, half_width, group_by, group_key, event_set,
       count(*) AS n_deltas, count(*) FILTER (mean_delta < 0) AS n_fell, count(*) FILTER (mean_delta > 0) AS n_rose,
       round(avg(mean_delta)::DECIMAL(38, 9), 2)::DOUBLE AS delta_mean,
       round(median(mean_delta)::DECIMAL(38, 9), 2)::DOUBLE AS delta_median,
       round(stddev_samp(mean_delta)::DECIMAL(38, 9), 2)::DOUBLE AS delta_std,
       min(mean_delta) AS delta_min, max(mean_delta) AS delta_max,
       round(avg(abs(mean_delta))::DECIMAL(38, 9), 2)::DOUBLE AS abs_mean
FROM (SELECT *, if(windows_overlap, 'overlapping', 'isolated') AS own_set,
             unnest(['event', 'station', 'season', 'station', 'season']) AS group_by,
             unnest([event_id, station_id, season, station_id, season]) AS group_key,
             unnest([own_set, own_set, own_set, 'all', 'all']) AS event_set
      FROM width_changes WHERE half_width IN (3, 5, 7) AND mean_delta IS NOT NULL)
GROUP BY ALL

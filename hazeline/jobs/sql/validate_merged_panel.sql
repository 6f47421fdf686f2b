WITH facts AS (
    SELECT *, (SELECT count(*) FROM stations WHERE stations.city = merged.city) AS s,
           (SELECT min(effective_date) FROM changes WHERE changes.city = merged.city) AS first_event,
           station_id IN (SELECT station_id FROM stations) AS known,
           count(*) OVER (PARTITION BY station_id, obs_date) AS copies
    FROM merged
)
SELECT *, expected = observed AS passed
FROM (SELECT city,
             unnest(['row_count', 'station_count', 'off_season_rows', 'duplicate_keys', 'null_stage', 'null_critical',
                     'missing_dates', 'null_stage_before_first_event']) AS check_name,
             unnest([730 * s, s, 428 * s, 0, 0, 0, 0, 0]) AS expected,
             unnest([count(*), count(DISTINCT station_id), count(*) - count(season), count(*) FILTER (copies > 1),
                     count(*) - count(stage), count(*) FILTER (stage IS NULL OR NOT known),
                     730 - count(DISTINCT obs_date) FILTER (year(obs_date) IN (2022, 2023)),
                     count(*) FILTER (stage IS NULL AND obs_date < first_event)]) AS observed
      FROM facts GROUP BY city, s)

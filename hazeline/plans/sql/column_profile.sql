SELECT column_name, data_type, count(*) FILTER (present AND value IS NULL) AS null_count,
       round((100 * null_count / nullif(count(present), 0))::DECIMAL(38, 9), 2)::DOUBLE AS null_pct,
       if(data_type = 'double', NULL, count(DISTINCT value)) AS n_distinct
FROM (VALUES ('station_id', 'string'), ('city', 'string'), ('obs_date', 'date'), ('file_year', 'int'),
             ('source_file', 'string') UNION ALL SELECT measure, 'double' FROM measures) AS c (column_name, data_type)
LEFT JOIN (SELECT *, true AS present
           FROM (SELECT COLUMNS(*)::VARCHAR FROM station_days)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    USING (column_name)
GROUP BY column_name, data_type

SELECT station_id, 100 * (count(*) - count(value)) / count(*) AS worst_null_pct, file_year AS worst_year,
       measure AS worst_measure, count(value) = 0 AS excluded
FROM reading_values GROUP BY station_id, file_year, measure
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY worst_null_pct DESC, file_year, measure) = 1

SELECT *, (row_number() OVER (PARTITION BY city, board ORDER BY null_pct DESC, station_id, file_year, measure))::INT
              AS place
FROM (SELECT city, if(measure = 'pm25_ugm3', 'pm25', 'weather') AS board, station_id, file_year, measure,
             round((100 * avg((value IS NULL)::INT))::DECIMAL(38, 9), 2)::DOUBLE AS null_pct
      FROM reading_values WHERE measure != 'pm10_ugm3' GROUP BY ALL)
QUALIFY place <= 5

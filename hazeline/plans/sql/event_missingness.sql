SELECT city, event_id, measure, count(*) AS n_cells, count(*) - count(value) AS null_count,
       round((100 * avg((value IS NULL)::INT))::DECIMAL(38, 9), 1)::DOUBLE AS null_pct
FROM grid_values GROUP BY ALL

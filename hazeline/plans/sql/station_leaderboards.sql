WITH scores AS (
    SELECT city, station_id,
           unnest(['highest_mean', 'lowest_mean', 'highest_median', 'highest_std', 'highest_max']) AS board,
           unnest([avg(pm25_ugm3), avg(pm25_ugm3), median(pm25_ugm3), stddev_samp(pm25_ugm3), max(pm25_ugm3)]) AS exact
    FROM station_days GROUP BY city, station_id
)
SELECT city, board, station_id, round(exact::DECIMAL(38, 9), 2)::DOUBLE AS score,
       (row_number() OVER (PARTITION BY city, board
                           ORDER BY if(board = 'lowest_mean', score, -score) NULLS LAST, station_id))::INT AS place
FROM scores

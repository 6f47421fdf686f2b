SELECT *, p75 - p25 AS iqr
FROM (SELECT city, group_by, group_key, count(*) AS n_obs, quantile_cont(pm25_ugm3, 0.25) AS p25,
             quantile_cont(pm25_ugm3, 0.5) AS p50, quantile_cont(pm25_ugm3, 0.75) AS p75,
             quantile_cont(pm25_ugm3, 0.9) AS p90, quantile_cont(pm25_ugm3, 0.95) AS p95
      FROM (SELECT city, 'station' AS group_by, station_id AS group_key, pm25_ugm3 FROM station_days
            UNION ALL SELECT city, 'stage', active_stage::VARCHAR, pm25_ugm3 FROM staged)
      WHERE pm25_ugm3 IS NOT NULL GROUP BY ALL)

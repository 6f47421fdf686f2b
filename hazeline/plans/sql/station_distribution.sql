SELECT station_id, count(pm25_ugm3) AS pm25_count,
       round(avg(pm25_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm25_mean,
       round(median(pm25_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm25_median,
       round(stddev_samp(pm25_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm25_std,
       round(min(pm25_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm25_min,
       round(max(pm25_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm25_max,
       round(avg(pm10_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm10_mean,
       round(median(pm10_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm10_median,
       round(stddev_samp(pm10_ugm3)::DECIMAL(38, 9), 2)::DOUBLE AS pm10_std,
       round(avg(air_temp_c)::DECIMAL(38, 9), 2)::DOUBLE AS temp_mean,
       round(avg(rh_pct)::DECIMAL(38, 9), 2)::DOUBLE AS rh_mean,
       round(avg(wind_speed_ms)::DECIMAL(38, 9), 2)::DOUBLE AS wind_mean
FROM station_days GROUP BY ALL

SELECT unnest(['pm25_negative', 'pm10_negative', 'rh_negative', 'wind_negative', 'rh_above_100', 'temp_too_low',
               'temp_too_high', 'wind_dir_out_of_range']) AS rule,
       unnest([count(*) FILTER (pm25_ugm3 < 0), count(*) FILTER (pm10_ugm3 < 0), count(*) FILTER (rh_pct < 0),
               count(*) FILTER (wind_speed_ms < 0), count(*) FILTER (rh_pct > 100), count(*) FILTER (air_temp_c < -20),
               count(*) FILTER (air_temp_c > 60), count(*) FILTER (wind_dir_deg NOT BETWEEN 0 AND 360)]) AS violations
FROM station_days

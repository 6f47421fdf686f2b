WITH spread AS (
    SELECT station_id, nullif(stddev_samp(air_temp_c), 0) AS t, nullif(stddev_samp(rh_pct), 0) AS h,
           nullif(stddev_samp(wind_speed_ms), 0) AS w
    FROM usable GROUP BY ALL
),
candidates AS (
    FROM usable
    WHERE season IS NOT NULL
      AND NOT EXISTS (FROM changes WHERE changes.city = usable.city AND abs(effective_date - obs_date) <= 7)
),
nearest AS (
    SELECT e.city, event_id, u.station_id, u.pm25_ugm3, c.obs_date AS matched_date, c.pm25_ugm3 AS matched_pm25,
           if(c.obs_date IS NULL, NULL, sqrt(coalesce(((u.air_temp_c - c.air_temp_c) / t) ** 2, 0)
                                           + coalesce(((u.rh_pct - c.rh_pct) / h) ** 2, 0)
                                           + coalesce(((u.wind_speed_ms - c.wind_speed_ms) / w) ** 2, 0))) AS distance
    FROM changes AS e
    JOIN usable AS u ON u.city = e.city AND u.obs_date = effective_date
    JOIN spread ON spread.station_id = u.station_id
    LEFT JOIN candidates AS c ON c.city = u.city AND c.station_id = u.station_id
    QUALIFY distance IS NULL OR distance <= min(distance) OVER (PARTITION BY event_id, u.station_id) + 1e-9
)
FROM nearest QUALIFY row_number() OVER (PARTITION BY event_id, station_id ORDER BY matched_date) = 1

WITH deltas AS (
    SELECT city, obs_date - i::INT AS day,
           round((avg(pm25_ugm3) FILTER (i > 0) - avg(pm25_ugm3) FILTER (i < 0))::DECIMAL(38, 9), 1)::DOUBLE AS delta
    FROM station_days, range(-7, 8) AS t (i) GROUP BY city, day HAVING delta IS NOT NULL
),
placebos AS (
    FROM deltas
    WHERE month(day) NOT BETWEEN 3 AND 9
      AND NOT EXISTS (FROM changes WHERE changes.city = deltas.city AND abs(effective_date - day) <= 14)
)
SELECT e.city, event_id, d.delta AS pm25_delta, count(p.delta) AS n_placebo,
       count(*) FILTER (p.delta <= d.delta) AS n_at_or_below, median(p.delta) AS placebo_median
FROM changes AS e
JOIN deltas AS d ON d.city = e.city AND d.day = effective_date
LEFT JOIN placebos AS p ON p.city = e.city
GROUP BY ALL

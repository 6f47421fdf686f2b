WITH chosen AS (
    SELECT city, event_id, h::INT AS half_width, event_set
    FROM changes AS e, range(3, 15) AS widths (h), (VALUES ('all'), ('isolated')) AS sets (event_set)
    WHERE event_set = 'all' OR NOT EXISTS (
        FROM changes AS other
        WHERE other.city = e.city AND other.event_id != e.event_id
            AND abs(other.effective_date - e.effective_date) <= 2 * h)
)
SELECT chosen.city, half_width, event_set, count(DISTINCT chosen.event_id) AS n_events,
       count(pm25_ugm3) FILTER (rel_day < 0) AS pre_count,
       round((avg(pm25_ugm3) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_mean,
       round((median(pm25_ugm3) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_median,
       round((stddev_samp(pm25_ugm3) FILTER (rel_day < 0))::DECIMAL(38, 9), 2)::DOUBLE AS pre_std,
       count(pm25_ugm3) FILTER (rel_day > 0) AS post_count,
       round((avg(pm25_ugm3) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_mean,
       round((median(pm25_ugm3) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_median,
       round((stddev_samp(pm25_ugm3) FILTER (rel_day > 0))::DECIMAL(38, 9), 2)::DOUBLE AS post_std
FROM chosen LEFT JOIN pairs ON pairs.event_id = chosen.event_id AND abs(rel_day) <= half_width
GROUP BY ALL

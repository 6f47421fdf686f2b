WITH sides AS (
    SELECT city, half_width, measure,
           round((avg(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 2) AS pre,
           round((avg(value) FILTER (rel_day > 0))::DECIMAL(38, 9), 2) AS post
    FROM wide_grid_values JOIN (VALUES (5), (7), (10)) AS widths (half_width) ON abs(rel_day) <= half_width
    GROUP BY ALL
), moves AS (
    SELECT city,
           max(pre::DOUBLE) FILTER (measure = 'pm25_ugm3' AND half_width = 7) AS pm25_pre,
           max(post::DOUBLE) FILTER (measure = 'pm25_ugm3' AND half_width = 7) AS pm25_post,
           max(gap) FILTER (measure = 'pm25_ugm3' AND half_width = 5) AS gap_5,
           max(gap) FILTER (measure = 'pm25_ugm3' AND half_width = 7) AS gap_7,
           max(gap) FILTER (measure = 'pm25_ugm3' AND half_width = 10) AS gap_10,
           max(gap) FILTER (measure = 'air_temp_c' AND half_width = 7) AS temp_gap,
           max(gap) FILTER (measure = 'rh_pct' AND half_width = 7) AS rh_gap,
           max(gap) FILTER (measure = 'wind_speed_ms' AND half_width = 7) AS wind_gap
    FROM (SELECT *, (post - pre)::DOUBLE AS gap FROM sides) GROUP BY city
), per_event AS (
    SELECT city, event_id,
           round((avg(pm25_ugm3) FILTER (rel_day > 0))::DECIMAL(38, 9), 1)
               - round((avg(pm25_ugm3) FILTER (rel_day < 0))::DECIMAL(38, 9), 1) AS shown_delta,
           event_id IN (SELECT a.event_id FROM changes AS a JOIN changes AS b USING (city)
                        WHERE a.event_id != b.event_id AND abs(a.effective_date - b.effective_date) <= 14) AS is_crowded
    FROM grid GROUP BY city, event_id
), spreads AS (
    SELECT city, round((max(mean) - min(mean))::DECIMAL(38, 9), 1)::DOUBLE AS spread
    FROM (SELECT city, rel_day, event_id, avg(pm25_ugm3) AS mean FROM grid GROUP BY ALL) GROUP BY city, rel_day
)
SELECT *, if(gap_5 + gap_7 + gap_10 IS NULL, NULL, least(gap_5, gap_7, gap_10) > 0 OR greatest(gap_5, gap_7, gap_10) < 0)
           AS direction_holds
FROM (SELECT city, count(DISTINCT event_id) AS n_events, count(DISTINCT station_id) AS n_stations,
             count(pm25_ugm3) / count(*) AS completeness
      FROM grid GROUP BY city)
JOIN moves USING (city)
JOIN (SELECT city, count(*) FILTER (shown_delta < 0) AS n_fell, count(*) FILTER (shown_delta > 0) AS n_rose,
             count(*) FILTER (is_crowded) AS n_overlapping
      FROM per_event GROUP BY city) USING (city)
JOIN (SELECT city, max(spread) AS max_spread FROM spreads GROUP BY city) USING (city)

SELECT * EXCLUDE (earlier, later, step),
       round(earlier::DECIMAL(38, 9), 2)::DOUBLE AS pre_mean, round(later::DECIMAL(38, 9), 2)::DOUBLE AS post_mean,
       round((later - earlier)::DECIMAL(38, 9), 2)::DOUBLE AS change,
       nullif(sign(change), 0) = nullif(sign(step), 0) AS with_stage
FROM (SELECT e.city, e.event_id, e.effective_date, action_type, official_order_title, m.measure,
             printf('Stage %d -> Stage %d', stage_from, stage_to) AS transition, stage_to - stage_from AS step,
             count(rel_day) AS n_cells, count(value) AS n_values,
             avg(value) FILTER (rel_day < 0) AS earlier, avg(value) FILTER (rel_day > 0) AS later,
             round((avg(value) FILTER (rel_day = 0))::DECIMAL(38, 9), 2)::DOUBLE AS event_mean
      FROM changes AS e
      JOIN measures AS m ON m.measure != 'wind_dir_deg'
      LEFT JOIN grid_values AS g ON g.event_id = e.event_id AND g.measure = m.measure
      GROUP BY ALL)

SELECT city, event_id, effective_date, min(days)::INT AS nearest_days, count(*) FILTER (days <= 14) AS n_overlapping,
       count(*) FILTER (days <= 14) > 0 AS windows_overlap, count(*) FILTER (days <= 7) > 0 AS neighbour_inside
FROM (SELECT a.*, abs(a.effective_date - b.effective_date) AS days
      FROM changes AS a LEFT JOIN changes AS b ON a.city = b.city AND a.event_id != b.event_id)
GROUP BY ALL

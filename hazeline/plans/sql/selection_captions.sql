SELECT station_id, season_label, strftime(min(obs_date), '%b %Y') || ' – '
    || strftime(max(obs_date), '%b %Y') AS date_coverage,
       strftime(max(obs_date), '%-d %B %Y') AS data_as_of,
       if(5 * count(pm25_ugm3) < 4 * count(*),
          'Coverage ' || (200 * count(pm25_ugm3) + count(*)) // (2 * count(*)) || '% for this selection', NULL)
          AS coverage_caveat,
       if(season_label = '2023-24', 'Season truncated — data ends 31 Dec 2023', NULL) AS truncation_note
FROM (SELECT *, unnest([season, 'All Seasons']) AS season_label FROM readings)
WHERE season_label IS NOT NULL GROUP BY station_id, season_label

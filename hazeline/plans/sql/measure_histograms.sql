WITH ranges AS (
    SELECT measure, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM reading_values WHERE measure != 'wind_dir_deg' AND value IS NOT NULL GROUP BY ALL
),
bins AS (
    SELECT measure, i::INT AS bin_no, low + (high - low) * (i - 1) / 30 AS bin_start,
           low + (high - low) * i / 30 AS bin_end
    FROM ranges, range(1, 31) AS t (i)
)
SELECT bins.*, count(value) AS n_values
FROM bins LEFT JOIN reading_values AS v
  ON v.measure = bins.measure AND value >= bin_start - 1e-9 AND (value < bin_end - 1e-9 OR bin_no = 30)
GROUP BY ALL

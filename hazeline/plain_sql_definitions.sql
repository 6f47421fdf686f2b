WITH
-- Readings with their season by the calendar, and their study season.
readings AS (
    SELECT *,
           CASE WHEN month(obs_date) >= 10 THEN printf('%d-%02d', year(obs_date), (year(obs_date) + 1) % 100)
                WHEN month(obs_date) <= 2 THEN printf('%d-%02d', year(obs_date) - 1, year(obs_date) % 100)
           END AS season,
           CASE WHEN obs_date BETWEEN '2022-10-01' AND '2023-02-28' THEN '2022-23'
                WHEN obs_date BETWEEN '2023-10-01' AND '2024-02-29' THEN '2023-24'
           END AS study_season,
           obs_date BETWEEN '2022-01-01' AND '2023-12-31' AS in_study
    FROM station_days
),
usable AS (
    FROM readings
    WHERE pm25_ugm3 >= 0 AND wind_speed_ms >= 0 AND air_temp_c BETWEEN -10 AND 55 AND rh_pct BETWEEN 0 AND 100
),
measures (place, measure, raw_header, low, high, flag_type) AS (
    VALUES (1, 'pm25_ugm3', 'PM2.5 (µg/m³)', 0, NULL, 'negative concentration'),
           (2, 'pm10_ugm3', 'PM10 (µg/m³)', 0, NULL, 'negative concentration'),
           (3, 'air_temp_c', 'AT (°C)', -10, 55, 'temperature out of [-10, 55] C'),
           (4, 'rh_pct', 'RH (%)', 0, 100, 'RH out of [0, 100] %'),
           (5, 'wind_speed_ms', 'WS (m/s)', 0, NULL, 'negative wind speed'),
           (6, 'wind_dir_deg', 'WD (deg)', 0, 360, 'wind direction out of [0, 360] deg')
),
reading_values AS (
    SELECT readings.*, measure,
           [pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct, wind_speed_ms, wind_dir_deg][place] AS value
    FROM readings, measures
),
typed_stations AS (
    SELECT * EXCLUDE (file_token) REPLACE (
        coalesce(regexp_full_match(lower(selected), '[\s\pZ]*true[\s\pZ]*'), false)::INT AS selected,
        TRY_CAST(regexp_extract(latitude, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS latitude,
        TRY_CAST(regexp_extract(longitude, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
            AS longitude)
    FROM stations
),

-- Events, and the stage of every city on every day of the study or of a reading.
changes AS (FROM stage_events WHERE verified = 'Yes'),
study_days AS (SELECT DATE '2022-01-01' + i::INT AS obs_date FROM range(730) AS t(i)),
all_days AS (
    SELECT obs_date, year(obs_date) IN (2022, 2023) AS in_study,
           CASE WHEN month(obs_date) >= 10 THEN printf('%d-%02d', year(obs_date), (year(obs_date) + 1) % 100)
                WHEN month(obs_date) <= 2 THEN printf('%d-%02d', year(obs_date) - 1, year(obs_date) % 100)
           END AS season
    FROM (FROM study_days UNION SELECT obs_date FROM station_days)
),
state AS (
    SELECT c.city, d.obs_date, d.season, d.in_study,
           coalesce(last(stage_to ORDER BY effective_date, row_no, event_id)
               FILTER (e.season = d.season AND effective_date <= obs_date), 0) AS stage,
           first(event_id ORDER BY row_no, event_id) FILTER (effective_date = obs_date) AS active_event_id,
           (active_event_id IS NOT NULL)::INT AS is_event_day,
           coalesce(min(obs_date - effective_date) FILTER (e.season = d.season AND effective_date <= obs_date),
                    if(is_event_day = 1, 0, NULL))::INT AS days_since_last_change,
           (min(effective_date - obs_date) FILTER (e.season = d.season AND effective_date > obs_date))::INT
               AS days_until_next_change
    FROM (SELECT city FROM stations UNION SELECT city FROM station_days UNION SELECT city FROM stage_events) AS c
    CROSS JOIN all_days AS d
    LEFT JOIN changes AS e ON e.city = c.city
    GROUP BY c.city, d.obs_date, d.season, d.in_study
),
staged AS (
    SELECT readings.*, stage AS active_stage
    FROM readings JOIN state USING (city, obs_date)
    WHERE study_season IS NOT NULL
),
merged AS (
    SELECT r.*, s.season, stage, is_event_day, days_since_last_change, days_until_next_change
    FROM station_days AS r LEFT JOIN (FROM state WHERE in_study) AS s USING (city, obs_date)
),

-- Sparse pairs of events and readings, and the dense grid around each event.
pairs AS (
    SELECT e.*, r.* EXCLUDE (city), (obs_date - effective_date)::INT AS rel_day
    FROM changes AS e JOIN station_days AS r ON r.city = e.city AND abs(obs_date - effective_date) <= 30
),
station_changes AS (
    SELECT city, event_id, event_direction, stage_from, stage_to, station_id,
           avg(pm25_ugm3) FILTER (rel_day < 0) AS earlier, avg(pm25_ugm3) FILTER (rel_day > 0) AS later
    FROM pairs WHERE abs(rel_day) BETWEEN 1 AND 7 GROUP BY ALL
),
width_changes AS (
    SELECT city, event_id, season, station_id, half_width::INT AS half_width, measure,
           count(value) FILTER (rel_day < 0) AS n_before, count(value) FILTER (rel_day >= 0) AS n_after,
           avg(value) FILTER (rel_day < 0) AS earlier, avg(value) FILTER (rel_day >= 0) AS later,
           round((later - earlier)::DECIMAL(38, 9), 1)::DOUBLE AS mean_delta,
           round((median(value) FILTER (rel_day >= 0) - median(value) FILTER (rel_day < 0))::DECIMAL(38, 9), 1)::DOUBLE
               AS median_delta,
           coalesce(min(nearest_days) <= 2 * half_width, false) AS windows_overlap
    FROM (SELECT *, unnest(['pm25_ugm3', 'pm10_ugm3']) AS measure, unnest([pm25_ugm3, pm10_ugm3]) AS value FROM pairs)
    LEFT JOIN (SELECT a.event_id, min(abs(a.effective_date - b.effective_date)) AS nearest_days
               FROM changes AS a JOIN changes AS b ON a.city = b.city AND a.event_id != b.event_id
               GROUP BY a.event_id) USING (event_id)
    JOIN range(3, 15) AS widths (half_width) ON abs(rel_day) <= half_width
    GROUP BY city, event_id, season, station_id, half_width, measure
),
wide_grid AS (
    FROM (SELECT city, event_id, event_direction, effective_date, station_id, i::INT AS rel_day,
                 effective_date + i::INT AS obs_date, ['Pre', 'Event', 'Post'][sign(i) + 2] AS period
          FROM changes JOIN (SELECT DISTINCT city, station_id FROM station_days) USING (city), range(-10, 11) AS t(i))
    LEFT JOIN station_days USING (city, station_id, obs_date)
),
grid AS (FROM wide_grid WHERE abs(rel_day) <= 7),
wide_grid_values AS (
    SELECT wide_grid.*, measure,
           [pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct, wind_speed_ms, wind_dir_deg][place] AS value
    FROM wide_grid, measures
),
grid_values AS (FROM wide_grid_values WHERE abs(rel_day) <= 7),

-- The message that counts for each known station-day.
current_updates AS (
    SELECT u.*, s.city
    FROM reading_updates AS u JOIN stations AS s USING (station_id)
    WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY issued_at DESC, update_id DESC) = 1
),

-- Raw station files, their rows and their measure cells.
all_files AS (
    SELECT file_name AS source_file, strlen(csv_text) AS file_size_bytes,
           regexp_split_to_array(csv_text, '\r?\n') AS lines, string_split(lines[1], ',') AS header,
           left(md5(replace(lines[1], ',', '|')), 12) AS schema_signature,
           (SELECT coalesce(string_agg(measure, ',' ORDER BY place), '') FROM measures
            WHERE NOT list_contains(string_split(regexp_extract(csv_text, '^(.*?)(\r?\n|$)', 1), ','), raw_header))
               AS missing_measures
    FROM station_files
),
files AS (
    SELECT all_files.*, station_id, city, station_name, if(suffix(source_file, '_22.csv'), 2022, 2023) AS file_year
    FROM all_files
    JOIN stations
      ON file_token = nullif(regexp_extract(source_file, '^raw_data_data_([^,]+),_.*_1D(_22)?\.csv$', 1), '')
),
file_rows AS (
    SELECT *, TRY_CAST(regexp_extract(cells[list_position(header, 'Timestamp')],
                  '^\s*(\d{4}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*$', 1) AS DATE) AS obs_date
    FROM (SELECT source_file, header, generate_subscripts(lines, 1) AS line_no,
                 string_split(unnest(lines), ',') AS cells
          FROM files)
    WHERE line_no > 1 AND cells != ['']
),
file_cells AS (
    SELECT source_file, line_no, obs_date, measure,
           regexp_replace(coalesce(cells[list_position(header, raw_header)], ''), '^\s+|\s+$', '', 'g') AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(cell AS DOUBLE))
                THEN TRY_CAST(cell AS DOUBLE) END AS value
    FROM file_rows, measures
),
file_dates AS (
    SELECT city, source_file, station_id, file_year, schema_signature, file_size_bytes, missing_measures,
           len(files.header)::INT AS column_count,
           count(line_no) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
           count(DISTINCT obs_date) AS distinct_dates,
           count(line_no) - count(obs_date) AS unparseable_timestamps,
           count(line_no) - count(DISTINCT obs_date) - sign(count(line_no) - count(obs_date)) AS duplicate_date_count,
           365 - count(DISTINCT obs_date) FILTER (year(obs_date) = file_year) AS missing_calendar_dates,
           count(line_no) - count(*) FILTER (year(obs_date) = file_year) AS dates_outside_year
    FROM files LEFT JOIN file_rows USING (source_file)
    GROUP BY ALL
),
ingested AS (
    SELECT station_id, city, station_name, file_year, obs_date,
           max(value) FILTER (measure = 'pm25_ugm3') AS pm25_ugm3,
           max(value) FILTER (measure = 'pm10_ugm3') AS pm10_ugm3,
           max(value) FILTER (measure = 'air_temp_c') AS air_temp_c,
           max(value) FILTER (measure = 'rh_pct') AS rh_pct,
           max(value) FILTER (measure = 'wind_speed_ms') AS wind_speed_ms,
           max(value) FILTER (measure = 'wind_dir_deg') AS wind_dir_deg,
           source_file
    FROM files JOIN file_cells USING (source_file)
    WHERE missing_measures = '' AND obs_date IS NOT NULL
    GROUP BY station_id, city, station_name, file_year, obs_date, source_file, line_no
    QUALIFY count(*) OVER (PARTITION BY station_id, obs_date) = 1
),

-- Hand-kept logs: cells, records and findings.
log_cells AS (
    SELECT log_id, place, regexp_extract(token, '(?s)^(.*?)(,|\r?\n)$', 1) AS cell,
           coalesce(sum(suffix(token, chr(10))::INT) OVER (
               PARTITION BY log_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line_no
    FROM (SELECT log_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
          FROM (SELECT log_id, regexp_extract_all(csv_text || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
                FROM log_files))
),
log_lines AS (
    SELECT log_id, (row_number() OVER (PARTITION BY log_id ORDER BY line_no) - 1)::INT AS row_no,
           list(if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell) ORDER BY place) AS cells
    FROM log_cells GROUP BY log_id, line_no HAVING list(cell) != ['']
),
logs AS (
    SELECT log_id, city, version_no, count(*) FILTER (row_no > 0) AS n_rows,
           count(*) FILTER (row_no = 0 AND cells = [
               'event_id', 'order_date', 'effective_date', 'season', 'action_type', 'stage_from', 'stage_to',
               'event_direction', 'immediate_effect', 'official_order_title', 'official_source', 'notes', 'verified'
           ]) = 1 AS header_ok,
           version_no = max(version_no) OVER (PARTITION BY city) AS newest
    FROM log_files LEFT JOIN log_lines USING (log_id) GROUP BY log_id, city, version_no
),
log_records AS (
    SELECT log_id, row_no, c[1] AS event_id, c[2] AS order_date, c[3] AS effective_date, c[4] AS season,
           c[5] AS action_type, c[6] AS stage_from, c[7] AS stage_to, c[8] AS event_direction,
           c[9] AS immediate_effect, c[10] AS official_order_title, c[11] AS official_source, c[12] AS notes,
           c[13] AS verified
    FROM (SELECT log_id, row_no, list_resize(cells, 13, '') AS c
          FROM log_lines JOIN logs USING (log_id) WHERE header_ok AND row_no > 0)
),
log_entries AS (
    SELECT *,
           TRY_CAST(regexp_extract(order_date, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS signed_on,
           TRY_CAST(regexp_extract(effective_date, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS effective_on,
           list_position([0, 1, 2, 3, 4]::DOUBLE[],
               TRY_CAST(regexp_extract(stage_from, '^[\d.eE+-]+$') AS DOUBLE)) - 1 AS f,
           list_position([0, 1, 2, 3, 4]::DOUBLE[], TRY_CAST(regexp_extract(stage_to, '^[\d.eE+-]+$') AS DOUBLE)) - 1
               AS t
    FROM (SELECT log_id, row_no, regexp_replace(COLUMNS(* EXCLUDE (log_id, row_no)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
          FROM log_records)
),
field_findings AS (
    SELECT log_id, row_no, field, code,
           CASE code WHEN 'not_verified' THEN 'NOT_READY' WHEN 'source_not_url' THEN 'FLAG' ELSE 'ERROR' END AS severity
    FROM log_entries, LATERAL (VALUES
        ('event_id', 'missing_required', event_id = ''),
        ('effective_date', 'missing_required', effective_date = ''),
        ('season', 'missing_required', season = ''),
        ('action_type', 'missing_required', action_type = ''),
        ('official_order_title', 'missing_required', official_order_title = ''),
        ('official_source', 'missing_required', official_source = ''),
        ('verified', 'missing_required', verified = ''),
        ('effective_date', 'missing_effective_date', effective_date = ''),
        ('order_date', 'bad_order_date', order_date != '' AND signed_on IS NULL),
        ('effective_date', 'bad_effective_date', effective_date != '' AND effective_on IS NULL),
        ('season', 'bad_season', season NOT IN ('', '2022-23', '2023-24')),
        ('action_type', 'bad_action_type',
            action_type NOT IN ('', 'invoke', 'escalate', 'de_escalate', 'revoke', 'other')),
        ('event_direction', 'bad_event_direction',
         event_direction NOT IN ('', 'activation', 'escalation', 'de_escalation', 'full_revocation', 'other')),
        ('immediate_effect', 'bad_immediate_effect', immediate_effect NOT IN ('', 'Yes', 'No')),
        ('verified', 'bad_verified', verified NOT IN ('', 'Yes', 'No')),
        ('stage_from', 'bad_stage_from', f IS NULL),
        ('stage_to', 'bad_stage_to', t IS NULL),
        ('verified', 'not_verified', verified IN ('', 'No')),
        ('official_source', 'source_not_url', NOT regexp_matches(official_source, '^(https?://|$)'))
    ) AS rules (field, code, broken)
    WHERE broken
),
transition_findings AS (
    SELECT log_id, row_no, code, 'FLAG' AS severity
    FROM log_entries, LATERAL (VALUES
        ('no_state_change', f = t),
        ('multi_stage_escalation', t - f >= 2),
        ('multi_stage_de_escalation', f - t >= 2 AND t > 0),
        ('action_stage_mismatch', NOT [f = 0 AND t >= 1, t > f, t BETWEEN 1 AND f - 1, t = 0]
            [list_position(['invoke', 'escalate', 'de_escalate', 'revoke'], action_type)]),
        ('direction_stage_mismatch', NOT [f = 0 AND t >= 1, t > f, t BETWEEN 1 AND f - 1, t = 0]
            [list_position(['activation', 'escalation', 'de_escalation', 'full_revocation'], event_direction)])
    ) AS rules (code, broken)
    WHERE broken AND f IS NOT NULL AND t IS NOT NULL
),
file_findings AS (
    SELECT log_id, 'columns_mismatch' AS code, '' AS event_id, 'ERROR' AS severity, []::INT[] AS row_nos
    FROM logs WHERE NOT header_ok
    UNION ALL
    SELECT log_id, 'empty_file', '', 'NOT_READY', [] FROM logs WHERE header_ok AND n_rows = 0
    UNION ALL
    SELECT log_id, 'duplicate_event_id', event_id, 'ERROR', list(row_no ORDER BY row_no)
    FROM log_entries WHERE event_id != '' GROUP BY log_id, event_id HAVING count(*) > 1
    UNION ALL
    SELECT log_id, 'not_chronological', '', 'ERROR', []
    FROM (SELECT *, TRY_CAST(regexp_extract(effective_date, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS d FROM log_records)
    GROUP BY log_id HAVING count(d) = count(*) AND list(d ORDER BY row_no) != list(d ORDER BY d)
),
findings AS (FROM field_findings UNION ALL BY NAME FROM transition_findings UNION ALL BY NAME FROM file_findings),
accepted_logs AS (FROM logs WHERE newest AND log_id NOT IN (SELECT log_id FROM findings WHERE severity = 'ERROR')),
accepted_events AS (SELECT city, log_entries.* FROM accepted_logs JOIN log_entries USING (log_id)
    WHERE verified = 'Yes')

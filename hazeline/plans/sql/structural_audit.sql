SELECT city, source_file, station_id, file_year, row_count, distinct_dates, unparseable_timestamps,
       duplicate_date_count, missing_calendar_dates, dates_outside_year, column_count - 25 AS extra_columns,
       missing_measures, missing_calendar_dates + dates_outside_year = 0 AS coverage_ok,
       coverage_ok AND missing_measures = '' AND duplicate_date_count = 0 AS structural_ok
FROM file_dates

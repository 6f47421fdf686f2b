SELECT city, station_id, unnest([2022, 2023]) AS file_year FROM stations WHERE city IN (SELECT city FROM files)
EXCEPT SELECT city, station_id, file_year FROM files

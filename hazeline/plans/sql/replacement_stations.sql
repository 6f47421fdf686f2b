WITH judged AS (
    SELECT s.city, station_id, radians(latitude) AS lat, radians(longitude) AS lon,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS located, bool_or(n = 0) AS fails
    FROM (SELECT station_id, file_year, measure, count(value) AS n FROM reading_values GROUP BY ALL)
    JOIN typed_stations AS s USING (station_id) GROUP BY ALL
),
distances AS (
    SELECT a.city, a.station_id, b.station_id AS replacement_id,
           2 * 6371 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))
               AS distance_km
    FROM judged AS a LEFT JOIN judged AS b ON a.city = b.city AND a.located AND b.located AND NOT b.fails
    WHERE a.fails
    QUALIFY distance_km IS NULL OR distance_km <= min(distance_km) OVER (PARTITION BY a.station_id) + 1e-9
)
FROM distances QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY replacement_id) = 1

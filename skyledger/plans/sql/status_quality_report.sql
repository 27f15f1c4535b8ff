-- Per column of flight_status: null, empty, sentinel, non-ASCII, NaN and negative counts.
SELECT 'page_id' AS column_name, count(*) AS total_rows, count(*) FILTER (page_id IS NULL) AS null_count, 0 AS empty_count, 0 AS sentinel_count, 0 AS non_ascii_count, 0 AS nan_count, count(*) FILTER (page_id < 0) AS negative_count FROM flight_status
UNION ALL SELECT 'pos' AS column_name, count(*) AS total_rows, count(*) FILTER (pos IS NULL) AS null_count, 0 AS empty_count, 0 AS sentinel_count, 0 AS non_ascii_count, 0 AS nan_count, count(*) FILTER (pos < 0) AS negative_count FROM flight_status
UNION ALL SELECT 'run_date' AS column_name, count(*) AS total_rows, count(*) FILTER (run_date IS NULL) AS null_count, 0 AS empty_count, 0 AS sentinel_count, 0 AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'flight_date' AS column_name, count(*) AS total_rows, count(*) FILTER (flight_date IS NULL) AS null_count, count(*) FILTER (flight_date = '') AS empty_count, count(*) FILTER (flight_date IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(flight_date, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'flight_status' AS column_name, count(*) AS total_rows, count(*) FILTER (flight_status IS NULL) AS null_count, count(*) FILTER (flight_status = '') AS empty_count, count(*) FILTER (flight_status IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(flight_status, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'departure_airport' AS column_name, count(*) AS total_rows, count(*) FILTER (departure_airport IS NULL) AS null_count, count(*) FILTER (departure_airport = '') AS empty_count, count(*) FILTER (departure_airport IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(departure_airport, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'departure_icao' AS column_name, count(*) AS total_rows, count(*) FILTER (departure_icao IS NULL) AS null_count, count(*) FILTER (departure_icao = '') AS empty_count, count(*) FILTER (departure_icao IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(departure_icao, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'departure_delay' AS column_name, count(*) AS total_rows, count(*) FILTER (departure_delay IS NULL) AS null_count, 0 AS empty_count, 0 AS sentinel_count, 0 AS non_ascii_count, count(*) FILTER (CAST(departure_delay AS VARCHAR) IN ('nan', '-nan')) AS nan_count, count(*) FILTER (departure_delay < 0) AS negative_count FROM flight_status
UNION ALL SELECT 'departure_scheduled' AS column_name, count(*) AS total_rows, count(*) FILTER (departure_scheduled IS NULL) AS null_count, count(*) FILTER (departure_scheduled = '') AS empty_count, count(*) FILTER (departure_scheduled IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(departure_scheduled, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'arrival_airport' AS column_name, count(*) AS total_rows, count(*) FILTER (arrival_airport IS NULL) AS null_count, count(*) FILTER (arrival_airport = '') AS empty_count, count(*) FILTER (arrival_airport IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(arrival_airport, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'arrival_icao' AS column_name, count(*) AS total_rows, count(*) FILTER (arrival_icao IS NULL) AS null_count, count(*) FILTER (arrival_icao = '') AS empty_count, count(*) FILTER (arrival_icao IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(arrival_icao, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'arrival_delay' AS column_name, count(*) AS total_rows, count(*) FILTER (arrival_delay IS NULL) AS null_count, 0 AS empty_count, 0 AS sentinel_count, 0 AS non_ascii_count, count(*) FILTER (CAST(arrival_delay AS VARCHAR) IN ('nan', '-nan')) AS nan_count, count(*) FILTER (arrival_delay < 0) AS negative_count FROM flight_status
UNION ALL SELECT 'arrival_scheduled' AS column_name, count(*) AS total_rows, count(*) FILTER (arrival_scheduled IS NULL) AS null_count, count(*) FILTER (arrival_scheduled = '') AS empty_count, count(*) FILTER (arrival_scheduled IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(arrival_scheduled, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'airline_name' AS column_name, count(*) AS total_rows, count(*) FILTER (airline_name IS NULL) AS null_count, count(*) FILTER (airline_name = '') AS empty_count, count(*) FILTER (airline_name IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(airline_name, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'airline_icao' AS column_name, count(*) AS total_rows, count(*) FILTER (airline_icao IS NULL) AS null_count, count(*) FILTER (airline_icao = '') AS empty_count, count(*) FILTER (airline_icao IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(airline_icao, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status
UNION ALL SELECT 'flight_icao' AS column_name, count(*) AS total_rows, count(*) FILTER (flight_icao IS NULL) AS null_count, count(*) FILTER (flight_icao = '') AS empty_count, count(*) FILTER (flight_icao IN ('unknown', 'Unknown', 'empty')) AS sentinel_count, count(*) FILTER (regexp_matches(flight_icao, '[^\x00-\x7F]')) AS non_ascii_count, 0 AS nan_count, 0 AS negative_count FROM flight_status

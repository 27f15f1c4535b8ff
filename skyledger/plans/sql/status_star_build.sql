-- Status fact: every cleaned row with its four keys (null matches null).
WITH clean AS (
  SELECT run_date, page_id, pos, flight_date, flight_status,
    regexp_replace(departure_airport, '[^\x00-\x7F]', '', 'g') AS departure_airport,
    CASE WHEN departure_icao = '' THEN 'Unknown' ELSE departure_icao END AS departure_icao,
    CASE WHEN coalesce(CAST(departure_delay AS VARCHAR), 'nan') IN ('nan', '-nan') THEN 0 ELSE departure_delay END AS departure_delay,
    CAST(substr(nullif(departure_scheduled, ''), 1, 10) AS DATE) AS departure_scheduled,
    regexp_replace(arrival_airport, '[^\x00-\x7F]', '', 'g') AS arrival_airport,
    CASE WHEN arrival_icao = '' THEN 'Unknown' ELSE arrival_icao END AS arrival_icao,
    CASE WHEN coalesce(CAST(arrival_delay AS VARCHAR), 'nan') IN ('nan', '-nan') THEN 0 ELSE arrival_delay END AS arrival_delay,
    CAST(substr(nullif(arrival_scheduled, ''), 1, 10) AS DATE) AS arrival_scheduled,
    CASE WHEN airline_name IN ('', 'empty') THEN 'Unknown' ELSE airline_name END AS airline_name,
    airline_icao,
    CASE WHEN flight_icao = '' THEN 'Unknown' ELSE flight_icao END AS flight_icao
  FROM flight_status
  WHERE flight_status IS DISTINCT FROM 'unknown' AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
)
SELECT c.flight_date, c.flight_status, c.departure_airport, c.departure_icao, c.departure_delay, c.departure_scheduled, c.arrival_airport, c.arrival_icao, c.arrival_delay, c.arrival_scheduled, c.airline_name, c.airline_icao, c.flight_icao, d0.flight_key, d1.dep_key, d2.arr_key, d3.airline_key
FROM clean AS c
JOIN (SELECT flight_date, flight_status, flight_icao, row_number() OVER (ORDER BY run_date, page_id, pos)::BIGINT AS flight_key
  FROM (SELECT *, row_number() OVER (PARTITION BY flight_date, flight_status, flight_icao ORDER BY run_date, page_id, pos) AS rn FROM clean) WHERE rn = 1) AS d0 ON c.flight_date IS NOT DISTINCT FROM d0.flight_date AND c.flight_status IS NOT DISTINCT FROM d0.flight_status AND c.flight_icao IS NOT DISTINCT FROM d0.flight_icao
JOIN (SELECT departure_airport, departure_icao, departure_delay, departure_scheduled, row_number() OVER (ORDER BY run_date, page_id, pos)::BIGINT AS dep_key
  FROM (SELECT *, row_number() OVER (PARTITION BY departure_airport, departure_icao, departure_delay, departure_scheduled ORDER BY run_date, page_id, pos) AS rn FROM clean) WHERE rn = 1) AS d1 ON c.departure_airport IS NOT DISTINCT FROM d1.departure_airport AND c.departure_icao IS NOT DISTINCT FROM d1.departure_icao AND c.departure_delay IS NOT DISTINCT FROM d1.departure_delay AND c.departure_scheduled IS NOT DISTINCT FROM d1.departure_scheduled
JOIN (SELECT arrival_airport, arrival_icao, arrival_delay, arrival_scheduled, row_number() OVER (ORDER BY run_date, page_id, pos)::BIGINT AS arr_key
  FROM (SELECT *, row_number() OVER (PARTITION BY arrival_airport, arrival_icao, arrival_delay, arrival_scheduled ORDER BY run_date, page_id, pos) AS rn FROM clean) WHERE rn = 1) AS d2 ON c.arrival_airport IS NOT DISTINCT FROM d2.arrival_airport AND c.arrival_icao IS NOT DISTINCT FROM d2.arrival_icao AND c.arrival_delay IS NOT DISTINCT FROM d2.arrival_delay AND c.arrival_scheduled IS NOT DISTINCT FROM d2.arrival_scheduled
JOIN (SELECT airline_name, airline_icao, row_number() OVER (ORDER BY run_date, page_id, pos)::BIGINT AS airline_key
  FROM (SELECT *, row_number() OVER (PARTITION BY airline_name, airline_icao ORDER BY run_date, page_id, pos) AS rn FROM clean) WHERE rn = 1) AS d3 ON c.airline_name IS NOT DISTINCT FROM d3.airline_name AND c.airline_icao IS NOT DISTINCT FROM d3.airline_icao

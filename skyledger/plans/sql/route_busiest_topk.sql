-- The twenty routes with the most flights.
WITH rec AS (SELECT DISTINCT * FROM flight_status),
fl AS (
  SELECT *, row_number() OVER (PARTITION BY flight_date, flight_icao ORDER BY run_date DESC, page_id DESC, pos DESC) AS rn,
    count(*) OVER (PARTITION BY flight_date, flight_icao) AS observations
  FROM rec WHERE flight_icao IS NOT NULL AND flight_icao <> ''
),
latest AS (
  SELECT flight_date, flight_icao, airline_icao, flight_status, departure_icao, arrival_icao, departure_delay, arrival_delay,
    departure_scheduled, run_date, observations::BIGINT AS observations
  FROM fl WHERE rn = 1
),
g AS (SELECT departure_icao, arrival_icao, count(*) AS flights FROM latest
      WHERE departure_icao IS NOT NULL AND departure_icao <> '' AND arrival_icao IS NOT NULL AND arrival_icao <> '' GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY flights DESC, departure_icao, arrival_icao))::INTEGER AS rank, departure_icao, arrival_icao, flights
FROM g ORDER BY flights DESC, departure_icao, arrival_icao LIMIT 20

-- Per route, the airline with the lowest mean arrival delay of landed flights.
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
g AS (SELECT departure_icao, arrival_icao, airline_icao, count(*) AS flights, avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay
      FROM latest WHERE flight_status = 'landed' AND departure_icao <> '' AND arrival_icao <> '' AND airline_icao <> ''
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY departure_icao, arrival_icao ORDER BY avg_arrival_delay, airline_icao) AS rn FROM g)
SELECT departure_icao, arrival_icao, airline_icao, flights, avg_arrival_delay FROM r WHERE rn = 1

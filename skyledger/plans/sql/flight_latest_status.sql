-- Each flight's latest record and its number of observations.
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
)
SELECT * FROM latest

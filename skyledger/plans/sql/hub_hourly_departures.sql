-- Per departure airport and scheduled local hour: flights and mean delay.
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
SELECT departure_icao, CAST(substr(departure_scheduled, 12, 2) AS INTEGER) AS local_hour, count(*) AS flights,
  avg(coalesce(departure_delay, 0)) AS avg_departure_delay
FROM latest WHERE departure_icao IS NOT NULL AND regexp_matches(departure_scheduled, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY ALL

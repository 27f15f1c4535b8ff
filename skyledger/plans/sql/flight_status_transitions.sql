-- Status changes between consecutive observations of a flight.
WITH rec AS (SELECT DISTINCT * FROM flight_status),
o AS (
  SELECT lag(flight_status) OVER (PARTITION BY flight_date, flight_icao ORDER BY run_date, page_id, pos) AS from_status, flight_status AS to_status
  FROM rec WHERE flight_icao IS NOT NULL AND flight_icao <> ''
)
SELECT from_status, to_status, count(*) AS transitions FROM o
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND from_status <> to_status GROUP BY ALL

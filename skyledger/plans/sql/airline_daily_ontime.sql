-- Per airline and flight date: landed flights, on-time share and mean arrival delay.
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
g AS (SELECT airline_icao, flight_date, count(*) AS landed, count(*) FILTER (coalesce(arrival_delay, 0) < 15) AS ontime,
        avg(coalesce(arrival_delay, 0)) AS avg_arrival_delay
      FROM latest WHERE flight_status = 'landed' AND airline_icao IS NOT NULL GROUP BY ALL)
SELECT airline_icao, flight_date, landed, round(TRY_CAST(CAST(((ontime) * 100) / nullif(landed, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS ontime_per, avg_arrival_delay FROM g

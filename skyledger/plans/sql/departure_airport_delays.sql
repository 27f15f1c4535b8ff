-- Per departure airport: flights, reported delays, mean and share delayed 15+ minutes.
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
g AS (SELECT departure_icao, count(*) AS flights, count(departure_delay) AS reported, avg(departure_delay) AS avg_departure_delay,
        count(*) FILTER (departure_delay >= 15) AS delayed
      FROM latest WHERE departure_icao IS NOT NULL AND flight_status IN ('active', 'landed') GROUP BY ALL)
SELECT departure_icao, flights, reported, avg_departure_delay, round(TRY_CAST(CAST(((delayed) * 100) / nullif(reported, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS delayed_per FROM g

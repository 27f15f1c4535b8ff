-- Per airline and status: records and share of the airline's records.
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
),
g AS (SELECT airline_name, airline_icao, flight_status, count(*) AS flights FROM clean GROUP BY ALL)
SELECT *, round(TRY_CAST(CAST(((flights) * 100) / nullif(sum(flights) OVER (PARTITION BY airline_name, airline_icao), 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS share_per FROM g

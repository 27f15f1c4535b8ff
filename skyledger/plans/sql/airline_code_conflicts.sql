-- Airline codes reported with two or more names.
WITH rec AS (SELECT DISTINCT * FROM flight_status),
g AS (SELECT airline_icao, airline_name, count(*) AS records FROM rec
      WHERE airline_icao <> '' AND airline_name NOT IN ('', 'empty') GROUP BY ALL)
SELECT * FROM g WHERE airline_icao IN (SELECT airline_icao FROM g GROUP BY airline_icao HAVING count(*) >= 2)

-- Natural keys with two or more rows: rows and distinct versions.
WITH v AS (SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, count(*) AS n FROM delay_stats GROUP BY ALL)
SELECT year, month, carrier, airport, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM v GROUP BY year, month, carrier, airport HAVING sum(n) >= 2

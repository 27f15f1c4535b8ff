-- Carriers ranked by on-time percentage within each airport and year.
WITH src AS (
  SELECT * FROM delay_stats
  WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND carrier_name IS NOT NULL AND airport IS NOT NULL AND airport_name IS NOT NULL AND coalesce(CAST(arr_flights AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_del15 AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(carrier_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(weather_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(nas_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(security_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(late_aircraft_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_cancelled AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_diverted AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(carrier_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(weather_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(nas_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(security_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(late_aircraft_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan')
),
clean AS (
  SELECT year, month, carrier, carrier_name, airport,
    string_split(string_split(airport_name, ', ')[2], ': ')[2] AS airport_name,
    arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted, arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
    string_split(airport_name, ', ')[1] AS city,
    string_split(string_split(airport_name, ', ')[2], ': ')[1] AS state,
    round(TRY_CAST(CAST(((arr_flights - arr_del15) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS ontime_per,
    round(TRY_CAST(CAST(((carrier_ct) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS aircarrierdelay_per,
    round(TRY_CAST(CAST(((weather_ct) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS weatherdelay_per,
    round(TRY_CAST(CAST(((nas_ct) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS nasdelay_per,
    round(TRY_CAST(CAST(((security_ct) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS securitydelay_per,
    round(TRY_CAST(CAST(((late_aircraft_ct) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS airlate_per,
    round(TRY_CAST(CAST(((arr_cancelled) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS cancelled_per,
    round(TRY_CAST(CAST(((arr_diverted) * 100) / nullif(arr_flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS diverted_per
  FROM src
),
star AS (
  SELECT * FROM clean WHERE city IS NOT NULL AND state IS NOT NULL AND airport_name IS NOT NULL
),
g AS (SELECT airport, year, carrier, sum(arr_flights) AS flights, sum(arr_del15) AS late FROM star GROUP BY airport, year, carrier),
s AS (SELECT airport, year, carrier, flights, round(TRY_CAST(CAST(((flights - late) * 100) / nullif(flights, 0) AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE AS ontime_per FROM g)
SELECT *, rank() OVER (PARTITION BY airport, year ORDER BY ontime_per DESC NULLS LAST)::INTEGER AS rank_in_airport FROM s

-- Rows whose counts or minutes contradict each other, one row per broken rule.
SELECT year, month, carrier, airport, 'late_exceeds_flights' AS rule FROM delay_stats WHERE coalesce(CAST(arr_del15 AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_flights AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND arr_del15 > arr_flights
UNION ALL SELECT year, month, carrier, airport, 'causes_mismatch' FROM delay_stats WHERE coalesce(CAST(carrier_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(weather_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(nas_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(security_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(late_aircraft_ct AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_del15 AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND abs(carrier_ct + weather_ct + nas_ct + security_ct + late_aircraft_ct - arr_del15) > 0.5
UNION ALL SELECT year, month, carrier, airport, 'minutes_mismatch' FROM delay_stats WHERE coalesce(CAST(carrier_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(weather_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(nas_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(security_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(late_aircraft_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_delay AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND abs(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay) > 0.5
UNION ALL SELECT year, month, carrier, airport, 'lost_exceeds_flights' FROM delay_stats WHERE coalesce(CAST(arr_cancelled AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_diverted AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND coalesce(CAST(arr_flights AS VARCHAR), 'nan') NOT IN ('nan', '-nan') AND arr_cancelled + arr_diverted > arr_flights

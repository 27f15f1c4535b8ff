-- Per column: null, NaN, negative and empty counts.
SELECT 'year' AS column_name, count(*) AS total_rows, count(*) FILTER (year IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (year < 0) AS negative_count, 0 AS empty_count FROM delay_stats
UNION ALL SELECT 'month' AS column_name, count(*) AS total_rows, count(*) FILTER (month IS NULL) AS null_count, 0 AS nan_count, count(*) FILTER (month < 0) AS negative_count, 0 AS empty_count FROM delay_stats
UNION ALL SELECT 'carrier', count(*), count(*) FILTER (carrier IS NULL), 0, 0, count(*) FILTER (carrier = '') FROM delay_stats
UNION ALL SELECT 'carrier_name', count(*), count(*) FILTER (carrier_name IS NULL), 0, 0, count(*) FILTER (carrier_name = '') FROM delay_stats
UNION ALL SELECT 'airport', count(*), count(*) FILTER (airport IS NULL), 0, 0, count(*) FILTER (airport = '') FROM delay_stats
UNION ALL SELECT 'airport_name', count(*), count(*) FILTER (airport_name IS NULL), 0, 0, count(*) FILTER (airport_name = '') FROM delay_stats
UNION ALL SELECT 'arr_flights', count(*), count(*) FILTER (arr_flights IS NULL), count(*) FILTER (CAST(arr_flights AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (arr_flights < 0), 0 FROM delay_stats
UNION ALL SELECT 'arr_del15', count(*), count(*) FILTER (arr_del15 IS NULL), count(*) FILTER (CAST(arr_del15 AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (arr_del15 < 0), 0 FROM delay_stats
UNION ALL SELECT 'carrier_ct', count(*), count(*) FILTER (carrier_ct IS NULL), count(*) FILTER (CAST(carrier_ct AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (carrier_ct < 0), 0 FROM delay_stats
UNION ALL SELECT 'weather_ct', count(*), count(*) FILTER (weather_ct IS NULL), count(*) FILTER (CAST(weather_ct AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (weather_ct < 0), 0 FROM delay_stats
UNION ALL SELECT 'nas_ct', count(*), count(*) FILTER (nas_ct IS NULL), count(*) FILTER (CAST(nas_ct AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (nas_ct < 0), 0 FROM delay_stats
UNION ALL SELECT 'security_ct', count(*), count(*) FILTER (security_ct IS NULL), count(*) FILTER (CAST(security_ct AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (security_ct < 0), 0 FROM delay_stats
UNION ALL SELECT 'late_aircraft_ct', count(*), count(*) FILTER (late_aircraft_ct IS NULL), count(*) FILTER (CAST(late_aircraft_ct AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (late_aircraft_ct < 0), 0 FROM delay_stats
UNION ALL SELECT 'arr_cancelled', count(*), count(*) FILTER (arr_cancelled IS NULL), count(*) FILTER (CAST(arr_cancelled AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (arr_cancelled < 0), 0 FROM delay_stats
UNION ALL SELECT 'arr_diverted', count(*), count(*) FILTER (arr_diverted IS NULL), count(*) FILTER (CAST(arr_diverted AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (arr_diverted < 0), 0 FROM delay_stats
UNION ALL SELECT 'arr_delay', count(*), count(*) FILTER (arr_delay IS NULL), count(*) FILTER (CAST(arr_delay AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (arr_delay < 0), 0 FROM delay_stats
UNION ALL SELECT 'carrier_delay', count(*), count(*) FILTER (carrier_delay IS NULL), count(*) FILTER (CAST(carrier_delay AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (carrier_delay < 0), 0 FROM delay_stats
UNION ALL SELECT 'weather_delay', count(*), count(*) FILTER (weather_delay IS NULL), count(*) FILTER (CAST(weather_delay AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (weather_delay < 0), 0 FROM delay_stats
UNION ALL SELECT 'nas_delay', count(*), count(*) FILTER (nas_delay IS NULL), count(*) FILTER (CAST(nas_delay AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (nas_delay < 0), 0 FROM delay_stats
UNION ALL SELECT 'security_delay', count(*), count(*) FILTER (security_delay IS NULL), count(*) FILTER (CAST(security_delay AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (security_delay < 0), 0 FROM delay_stats
UNION ALL SELECT 'late_aircraft_delay', count(*), count(*) FILTER (late_aircraft_delay IS NULL), count(*) FILTER (CAST(late_aircraft_delay AS VARCHAR) IN ('nan', '-nan')), count(*) FILTER (late_aircraft_delay < 0), 0 FROM delay_stats

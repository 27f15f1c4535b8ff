-- Records per number of days between flight date and poll day.
WITH rec AS (SELECT DISTINCT * FROM flight_status)
SELECT (run_date - CAST(flight_date AS DATE))::INTEGER AS lag_days, count(*) AS records
FROM rec WHERE regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(flight_date, '%Y-%m-%d') IS NOT NULL
GROUP BY ALL

-- Records per poll day and status.
WITH rec AS (SELECT DISTINCT * FROM flight_status)
SELECT run_date, flight_status, count(*) AS records FROM rec GROUP BY ALL

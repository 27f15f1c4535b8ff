-- One row per landed record.
WITH rec AS (SELECT DISTINCT * FROM flight_status)
SELECT * FROM rec

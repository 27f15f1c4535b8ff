-- Rows of poll day 2025-07-04.
SELECT * FROM flight_status WHERE run_date = DATE '2025-07-04'

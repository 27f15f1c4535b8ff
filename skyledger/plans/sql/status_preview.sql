-- First hundred records by flight date, then poll position.
SELECT * FROM flight_status ORDER BY flight_date NULLS FIRST, run_date, page_id, pos LIMIT 100

-- Carriers with two or more names and when each was used.
WITH g AS (
  SELECT carrier, carrier_name, min(year * 100 + month) AS first_period, max(year * 100 + month) AS last_period, count(*) AS rows
  FROM delay_stats WHERE carrier_name IS NOT NULL GROUP BY carrier, carrier_name
)
SELECT * FROM g WHERE carrier IN (SELECT carrier FROM g GROUP BY carrier HAVING count(*) >= 2)

-- Airports with two or more labels and when each was used.
WITH g AS (
  SELECT airport, airport_name, min(year * 100 + month) AS first_period, max(year * 100 + month) AS last_period, count(*) AS rows
  FROM delay_stats WHERE airport_name IS NOT NULL GROUP BY airport, airport_name
)
SELECT * FROM g WHERE airport IN (SELECT airport FROM g GROUP BY airport HAVING count(*) >= 2)

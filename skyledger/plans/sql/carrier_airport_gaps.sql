-- Runs of missing months between each carrier-airport pair's first and last month.
WITH m AS (SELECT DISTINCT carrier, airport, year * 12 + month - 1 AS mi FROM delay_stats),
n AS (SELECT carrier, airport, mi, lead(mi) OVER (PARTITION BY carrier, airport ORDER BY mi) AS next_mi FROM m)
SELECT carrier, airport,
  make_date(((mi + 1) // 12)::BIGINT, ((mi + 1) % 12 + 1)::BIGINT, 1) AS gap_start,
  make_date(((next_mi - 1) // 12)::BIGINT, ((next_mi - 1) % 12 + 1)::BIGINT, 1) AS gap_end,
  (next_mi - mi - 1)::BIGINT AS months
FROM n WHERE next_mi - mi > 1

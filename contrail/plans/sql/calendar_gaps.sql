-- with: _loaded_fact
-- Runs of days missing from the calendar that loading each month's span leaves.
, days AS (
  SELECT DISTINCT CAST(unnest(generate_series(min(_date), max(_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM staged WHERE FileMonth IS NOT NULL GROUP BY FileMonth HAVING count(_date) > 0
), n AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM days)
SELECT CAST(p + INTERVAL 1 DAY AS DATE) AS GapStart, CAST(d - INTERVAL 1 DAY AS DATE) AS GapEnd, CAST(date_diff('day', p, d) - 1 AS INTEGER) AS Days
FROM n WHERE date_diff('day', p, d) > 1

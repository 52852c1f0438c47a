-- with: _loaded_fact
-- Monthly volume against a year earlier, with runs of shock months (ratio below 0.85).
, m AS (
  SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth, count(*) AS Flights,
         count(*) FILTER (WHERE Cancelled = false) AS Flown, count(*) FILTER (WHERE Cancelled) AS cancelled
  FROM loaded_fact GROUP BY 1, 2
), j AS (
  SELECT m.*, p.Flights AS FlightsPY, CAST(m.Flights AS DOUBLE) / p.Flights AS Ratio,
         coalesce(CAST(m.Flights AS DOUBLE) / p.Flights < 0.85, false) AS IsShock, m.Yr * 12 + m.Mnth AS idx
  FROM m LEFT JOIN m p ON p.Yr = m.Yr - 1 AND p.Mnth = m.Mnth
), s AS (
  SELECT idx, row_number() OVER (PARTITION BY run ORDER BY idx) AS MonthsInShock
  FROM (SELECT idx, idx - row_number() OVER (ORDER BY idx) AS run FROM j WHERE IsShock)
)
SELECT Yr, Mnth, Flights, Flown, FlightsPY, Ratio, IsShock, CAST(coalesce(s.MonthsInShock, 0) AS INTEGER) AS MonthsInShock,
       CAST(cancelled AS DOUBLE) / Flights AS CancellationRate
FROM j LEFT JOIN s USING (idx)

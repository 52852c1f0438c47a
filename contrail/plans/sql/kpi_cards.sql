-- with: _loaded_fact
-- Current, prior-year and change of five headline measures per month.
, m AS (
  SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth,
         CAST(count(*) AS DOUBLE) AS Flights,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(DepDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeDeparture,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeArrival,
         CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS CancellationRate,
         CAST(count(*) FILTER (WHERE Diverted) AS DOUBLE) / count(*) AS DiversionRate
  FROM loaded_fact GROUP BY 1, 2
)
SELECT c.Measure, c.Yr, c.Mnth, c.CY, p.CY AS PY, (c.CY - p.CY) / nullif(p.CY, 0) AS YoY
FROM (SELECT * FROM m UNPIVOT INCLUDE NULLS (CY FOR Measure IN (Flights, OnTimeDeparture, OnTimeArrival, CancellationRate, DiversionRate))) c
LEFT JOIN (SELECT * FROM m UNPIVOT INCLUDE NULLS (CY FOR Measure IN (Flights, OnTimeDeparture, OnTimeArrival, CancellationRate, DiversionRate))) p
  ON p.Measure = c.Measure AND p.Yr = c.Yr - 1 AND p.Mnth = c.Mnth

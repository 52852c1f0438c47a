-- with: _loaded_fact
-- One row per carrier and month with the operations dashboard's measures.
, g AS (
  SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth, CarrierID, count(*) AS Flights,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(DepDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeDeparture,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeArrival,
         CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS CancellationRate,
         CAST(count(*) FILTER (WHERE Diverted) AS DOUBLE) / count(*) AS DiversionRate,
         CAST(coalesce(sum(LateAircraftDelay), 0) AS DOUBLE) / nullif(coalesce(sum(CarrierDelay), 0) + coalesce(sum(WeatherDelay), 0)
           + coalesce(sum(NASDelay), 0) + coalesce(sum(SecurityDelay), 0) + coalesce(sum(LateAircraftDelay), 0), 0) AS LateAircraftShare
  FROM loaded_fact GROUP BY 1, 2, 3
), names AS (
  SELECT CAST(CarrierID AS INTEGER) AS CarrierID, CarrierName AS AirlineName FROM carrier_registry
  UNION ALL
  SELECT DISTINCT CarrierID, 'Unknown carrier ' || CAST(CarrierID AS VARCHAR) FROM loaded_fact
  WHERE CarrierID NOT IN (SELECT CarrierID FROM carrier_registry)
)
SELECT g.Yr, g.Mnth, g.CarrierID, n.AirlineName, g.Flights, p.Flights AS FlightsPY,
       CAST(g.Flights - p.Flights AS DOUBLE) / nullif(p.Flights, 0) AS YoYPct,
       g.OnTimeDeparture, g.OnTimeArrival, g.CancellationRate, g.DiversionRate, g.LateAircraftShare
FROM g LEFT JOIN g p ON p.Yr = g.Yr - 1 AND p.Mnth = g.Mnth AND p.CarrierID = g.CarrierID
LEFT JOIN names n ON n.CarrierID = g.CarrierID

-- with: _loaded_fact
-- On-time share of carriers and of their rivals on the same routes.
, r AS (
  SELECT CarrierID, year(FlightDate) AS Yr, OriginAirportID, DestAirportID, count(*) AS n,
         count(*) FILTER (WHERE ArrDelay BETWEEN -10 AND 10) AS ontime
  FROM loaded_fact WHERE Cancelled = false GROUP BY ALL
), rivals AS (
  SELECT a.CarrierID, a.Yr, a.OriginAirportID, a.DestAirportID, any_value(a.n) AS n, any_value(a.ontime) AS ontime,
         sum(b.ontime) / sum(b.n) AS share
  FROM r a JOIN r b ON a.Yr = b.Yr AND a.OriginAirportID = b.OriginAirportID AND a.DestAirportID = b.DestAirportID AND a.CarrierID <> b.CarrierID
  GROUP BY a.CarrierID, a.Yr, a.OriginAirportID, a.DestAirportID
)
SELECT CarrierID, Yr, count(*) AS Routes, sum(n) AS Flights, sum(ontime) / sum(n) AS OnTimeShare, sum(n * share) / sum(n) AS RivalShare
FROM rivals GROUP BY CarrierID, Yr

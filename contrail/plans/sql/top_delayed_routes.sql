-- with: _loaded_fact
-- The twenty routes with the greatest mean arrival delay among routes with 30 or more flown flights.
, r AS (
  SELECT OriginAirportID, DestAirportID, count(*) AS Flights, avg(ArrDelay) AS MeanArrDelay
  FROM loaded_fact WHERE Cancelled = false AND ArrDelay IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY MeanArrDelay DESC, OriginAirportID, DestAirportID) AS INTEGER) AS Rank,
       OriginAirportID, DestAirportID, Flights, MeanArrDelay
FROM r ORDER BY MeanArrDelay DESC, OriginAirportID, DestAirportID LIMIT 20

-- with: _loaded_fact
-- Per origin airport: volume, punctuality both ways, disruption rates, median delay and rank.
, a AS (
  SELECT OriginAirportID, count(*) AS Flights,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(DepDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeDeparture,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeArrival,
         CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS CancellationRate,
         CAST(count(*) FILTER (WHERE Diverted) AS DOUBLE) / count(*) AS DiversionRate,
         quantile_cont(ArrDelay, 0.5) FILTER (WHERE Cancelled = false) AS MedianArrDelay
  FROM loaded_fact GROUP BY 1
)
SELECT a.OriginAirportID, d.IATA, Flights, OnTimeDeparture, OnTimeArrival, CancellationRate, DiversionRate, MedianArrDelay,
       CAST(row_number() OVER (ORDER BY OnTimeArrival ASC NULLS LAST, a.OriginAirportID) AS INTEGER) AS ArrivalRank
FROM a LEFT JOIN dim_airport d ON d.AirportID = a.OriginAirportID

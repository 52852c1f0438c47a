-- with: _loaded_fact
-- Per airport, departures from a disruption up to the next normal departure.
, legs AS (
  SELECT OriginAirportID, coalesce(Cancelled, false) OR coalesce(Diverted, false) AS bad,
         NOT (coalesce(Cancelled, false) OR coalesce(Diverted, false)) AND Cancelled = false AND DepDelay BETWEEN -10 AND 10 AS normal,
         row_number() OVER (PARTITION BY OriginAirportID ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey) AS place
  FROM loaded_fact
), ahead AS (
  SELECT OriginAirportID, bad, min(CASE WHEN normal THEN place END) OVER (
           PARTITION BY OriginAirportID ORDER BY place ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - place AS legs
  FROM legs
)
SELECT OriginAirportID, count(*) FILTER (WHERE bad) AS Disruptions, count(legs) FILTER (WHERE bad) AS Recovered,
       avg(legs) FILTER (WHERE bad) AS MeanLegs, max(legs) FILTER (WHERE bad) AS MaxLegs
FROM ahead GROUP BY OriginAirportID

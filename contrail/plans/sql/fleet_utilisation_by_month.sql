-- with: _loaded_fact
-- Per carrier and month: active tails, legs per tail-day and mean same-day ground time.
, legs AS (SELECT * FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL)
, n AS (
  SELECT CarrierID, FlightMonth, FlightDate, DestAirportID, SchedArrTime,
         lead(OriginAirportID) OVER w AS NextOrigin, lead(FlightDate) OVER w AS NextDate, lead(SchedDepTime) OVER w AS NextSchedDep
  FROM legs WINDOW w AS (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey)
), t AS (
  SELECT CarrierID, FlightMonth, count(*) AS SameDayTurns, avg(NextSchedDep - SchedArrTime) AS MeanTurnMinutes
  FROM n WHERE NextOrigin = DestAirportID AND NextDate = FlightDate GROUP BY 1, 2
), b AS (
  SELECT CarrierID, FlightMonth, count(DISTINCT TailNumber) AS ActiveTails, count(*) AS Legs,
         count(DISTINCT {'t': TailNumber, 'd': FlightDate}) AS TailDays
  FROM legs GROUP BY 1, 2
)
SELECT b.CarrierID, b.FlightMonth, ActiveTails, Legs, TailDays, CAST(Legs AS DOUBLE) / TailDays AS LegsPerTailDay,
       coalesce(SameDayTurns, 0) AS SameDayTurns, MeanTurnMinutes
FROM b LEFT JOIN t USING (CarrierID, FlightMonth)

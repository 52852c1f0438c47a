-- with: _loaded_fact
-- Scheduled ground time before the tail's next departure from the arrival airport.
, legs AS (SELECT * FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL)
, n AS (
  SELECT FlightKey, TailNumber, FlightDate, SchedArrTime, DestAirportID,
         lead(OriginAirportID) OVER w AS NextOrigin, lead(SchedDepTime) OVER w AS NextSchedDep, lead(FlightDate) OVER w AS NextDate
  FROM legs WINDOW w AS (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey)
)
SELECT FlightKey, TailNumber, DestAirportID AS AirportID, FlightDate, NextDate,
       CAST(date_diff('day', FlightDate, NextDate) * 1440 + NextSchedDep - SchedArrTime AS INTEGER) AS TurnMinutes
FROM n WHERE NextOrigin = DestAirportID

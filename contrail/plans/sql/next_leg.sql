-- with: _loaded_fact
-- Each flown leg with a known tail and the origin, departure and date of the tail's next leg.
, legs AS (SELECT * FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL)
SELECT FlightKey, TailNumber, FlightDate, SchedDepTime, SchedArrTime, DestAirportID,
       lead(OriginAirportID) OVER w AS NextOrigin, lead(SchedDepTime) OVER w AS NextSchedDep, lead(FlightDate) OVER w AS NextDate
FROM legs
WINDOW w AS (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey)

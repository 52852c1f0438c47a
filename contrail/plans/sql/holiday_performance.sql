-- with: _loaded_fact
-- Volume, punctuality and cancellations on each holiday and on other days.
SELECT coalesce(h.HolidayName, 'Other days') AS DayType, count(DISTINCT FlightDate) AS Days, count(*) AS Flights,
       CAST(count(*) AS DOUBLE) / count(DISTINCT FlightDate) AS FlightsPerDay,
       CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeArrivalShare,
       CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS CancellationRate
FROM loaded_fact f LEFT JOIN holidays h ON h.HolidayDate = f.FlightDate GROUP BY 1

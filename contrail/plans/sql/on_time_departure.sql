-- with: _loaded_fact
-- Share of flown flights departing within ten minutes either way, per origin airport.
SELECT OriginAirportID,
       count(*) FILTER (WHERE Cancelled = false) AS FlownFlights,
       count(*) FILTER (WHERE Cancelled = false AND abs(DepDelay) <= 10) AS OnTimeFlights,
       CAST(count(*) FILTER (WHERE Cancelled = false AND abs(DepDelay) <= 10) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeShare
FROM loaded_fact GROUP BY 1

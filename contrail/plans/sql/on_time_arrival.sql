-- with: _loaded_fact
-- Share of flown flights arriving within ten minutes either way, per carrier and year.
SELECT CarrierID, CAST(year(FlightDate) AS SMALLINT) AS Yr,
       count(*) FILTER (WHERE Cancelled = false) AS FlownFlights,
       count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS OnTimeFlights,
       CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeShare
FROM loaded_fact GROUP BY 1, 2

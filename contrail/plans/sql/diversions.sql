-- with: _loaded_fact
-- Diverted flights and the diversion rate per origin airport.
SELECT OriginAirportID, count(*) AS Flights, count(*) FILTER (WHERE Diverted) AS DivertedFlights,
       CAST(count(*) FILTER (WHERE Diverted) AS DOUBLE) / count(*) AS DiversionRate
FROM loaded_fact GROUP BY 1

-- with: _loaded_fact
-- Cancelled flights and the cancellation rate per carrier and month.
SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth, CarrierID,
       count(*) AS Flights, count(*) FILTER (WHERE Cancelled) AS CancelledFlights,
       CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS CancellationRate
FROM loaded_fact GROUP BY 1, 2, 3

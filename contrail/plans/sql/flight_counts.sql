-- with: _loaded_fact
-- Scheduled flights per carrier and month.
SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth, CarrierID, count(*) AS Flights
FROM loaded_fact GROUP BY 1, 2, 3

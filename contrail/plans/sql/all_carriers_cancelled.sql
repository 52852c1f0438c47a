-- with: _loaded_fact
-- Each carrier's cancellations per month beside all carriers' cancellations that month.
, c AS (
  SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth, CarrierID,
         count(*) FILTER (WHERE Cancelled) AS CancelledFlights
  FROM loaded_fact GROUP BY 1, 2, 3
)
SELECT Yr, Mnth, CarrierID, CancelledFlights, CAST(sum(CancelledFlights) OVER (PARTITION BY Yr, Mnth) AS BIGINT) AS AllCarriersCancelled,
       CAST(CancelledFlights AS DOUBLE) / nullif(sum(CancelledFlights) OVER (PARTITION BY Yr, Mnth), 0) AS CarrierShare
FROM c

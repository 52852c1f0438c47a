-- with: _loaded_fact
-- Cancelled, diverted and cause-coded flights with their category and cancellation code.
, c AS (
  SELECT *, CASE WHEN Cancelled THEN 'cancelled' WHEN Diverted THEN 'diverted'
                 WHEN CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL OR SecurityDelay IS NOT NULL
                      OR LateAircraftDelay IS NOT NULL THEN 'cause coded' END AS Category
  FROM loaded_fact
)
SELECT FlightKey, FlightDate, CarrierID, OriginAirportID, Category,
       CASE WHEN Category = 'cancelled' THEN RawCancellationCode END AS CancellationCode
FROM c WHERE Category IS NOT NULL

-- with: _loaded_fact
-- Per known tail over all scheduled rows: dates, flights, minutes, distance, mean over all rows, lowest carrier.
, g AS (
  SELECT TailNumber, min(FlightDate) AS FirstFlightDate, max(FlightDate) AS LastFlightDate, count(*) AS TotalFlights,
         CAST(sum(ActualElapsedTime) AS BIGINT) AS TotalBlockMinutes, CAST(sum(Distance) AS BIGINT) AS TotalDistance,
         min(CarrierID) AS AssociatedCarriers
  FROM loaded_fact WHERE TailNumber IS NOT NULL GROUP BY 1
)
SELECT TailNumber, FirstFlightDate, LastFlightDate, TotalFlights, TotalBlockMinutes, TotalDistance,
       CAST(CAST((200 * TotalBlockMinutes + TotalFlights) // (2 * TotalFlights) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS AvgBlockMinutesPerCycle,
       AssociatedCarriers
FROM g

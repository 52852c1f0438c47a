-- Carrier dimension seeded from the registry.
SELECT CAST(CarrierID AS INTEGER) AS CarrierID, Code AS IATA, CarrierName AS AirlineName, MergedInto,
       CAST(ActiveThrough AS DATE) AS ActiveThrough, CAST(NULL AS VARCHAR) AS TailNumbers,
       CAST(NULL AS INTEGER) AS TotalAirframes, false AS IsInferred
FROM carrier_registry

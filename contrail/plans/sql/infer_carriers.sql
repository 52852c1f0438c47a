-- Carriers in the staged rows but absent from the registry, as inferred members.
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END AS CarrierID, Reporting_Airline
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
)
SELECT CarrierID, max(Reporting_Airline) AS IATA, 'Unknown carrier ' || CAST(CarrierID AS VARCHAR) AS AirlineName,
       CAST(NULL AS VARCHAR) AS MergedInto, CAST(NULL AS DATE) AS ActiveThrough, CAST(NULL AS VARCHAR) AS TailNumbers,
       CAST(NULL AS INTEGER) AS TotalAirframes, true AS IsInferred
FROM r WHERE CarrierID IS NOT NULL AND CarrierID NOT IN (SELECT CarrierID FROM carrier_registry)
GROUP BY CarrierID

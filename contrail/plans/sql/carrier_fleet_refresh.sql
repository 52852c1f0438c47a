-- with: _loaded_fact
-- Carrier dimension (registry plus inferred carriers) after the fleet refresh.
, inferred AS (
  SELECT CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END AS CarrierID, FileMonth, max(Reporting_Airline COLLATE "C") AS code
  FROM staged WHERE FileMonth IN (SELECT FileMonth FROM month_stats WHERE dated > 0) GROUP BY ALL
), members AS (
  SELECT CAST(CarrierID AS INTEGER) AS CarrierID, Code AS IATA, CarrierName AS AirlineName, MergedInto,
         CAST(ActiveThrough AS DATE) AS ActiveThrough, false AS IsInferred
  FROM carrier_registry
  UNION ALL
  SELECT CarrierID, arg_min(code, FileMonth), 'Unknown carrier ' || CAST(CarrierID AS VARCHAR), NULL, NULL, true
  FROM inferred WHERE CarrierID IS NOT NULL AND CarrierID NOT IN (SELECT CarrierID FROM carrier_registry) GROUP BY CarrierID
), fleet AS (
  SELECT CarrierID, string_agg(TailNumber, ', ' ORDER BY TailNumber COLLATE "C") AS TailNumbers, CAST(count(*) AS INTEGER) AS TotalAirframes
  FROM (SELECT DISTINCT CarrierID, TailNumber FROM loaded_fact WHERE TailNumber IS NOT NULL) GROUP BY 1
)
SELECT m.CarrierID, IATA, AirlineName, MergedInto, ActiveThrough, f.TailNumbers, f.TotalAirframes, IsInferred
FROM members m LEFT JOIN fleet f USING (CarrierID)

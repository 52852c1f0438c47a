-- Carrier codes used by more than one carrier id, with each id's dates and registration.
WITH r AS (
  SELECT Reporting_Airline AS Code,
         CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END AS CarrierID,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS d
  FROM ontime_rows
), p AS (
  SELECT Code, CarrierID, min(d) AS FirstDate, max(d) AS LastDate, count(*) AS "Rows"
  FROM r WHERE d IS NOT NULL AND Code IS NOT NULL AND CarrierID IS NOT NULL GROUP BY Code, CarrierID
)
SELECT p.Code, p.CarrierID, p.FirstDate, p.LastDate, p."Rows",
       EXISTS (SELECT 1 FROM carrier_registry c WHERE c.CarrierID = p.CarrierID) AS Registered
FROM p WHERE p.Code IN (SELECT Code FROM p GROUP BY Code HAVING count(*) >= 2)

-- with: _loaded_fact
-- Each loaded fact row with its calendar, carrier, airport (both roles) and airframe attributes.
, carriers AS (
  SELECT CAST(CarrierID AS INTEGER) AS CarrierID, Code AS CarrierIATA, CarrierName AS AirlineName FROM carrier_registry
  UNION ALL
  SELECT CarrierID, arg_min(code, FileMonth), 'Unknown carrier ' || CAST(CarrierID AS VARCHAR)
  FROM (SELECT CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END AS CarrierID,
               FileMonth, max(Reporting_Airline COLLATE "C") AS code
        FROM staged WHERE FileMonth IN (SELECT FileMonth FROM month_stats WHERE dated > 0) GROUP BY ALL)
  WHERE CarrierID IS NOT NULL AND CarrierID NOT IN (SELECT CarrierID FROM carrier_registry) GROUP BY CarrierID
), airframes AS (
  SELECT TailNumber, CAST(count(*) AS INTEGER) AS AirframeFlights FROM loaded_fact
  WHERE TailNumber IS NOT NULL AND Cancelled = false GROUP BY 1
)
SELECT f.FlightKey, f.FlightDate, f.CarrierID, f.OriginAirportID, f.DestAirportID, f.TailNumber, f.DepDelay, f.ArrDelay,
       f.Cancelled, f.Diverted, CAST(year(f.FlightDate) AS SMALLINT) AS Yr, CAST(month(f.FlightDate) AS SMALLINT) AS Mnth,
       dayname(f.FlightDate) AS DayName, dayofweek(f.FlightDate) IN (0, 6) AS IsWeekend, c.CarrierIATA, c.AirlineName,
       o.IATA AS OriginIATA, o.CityName AS OriginCityName, d.IATA AS DestIATA, d.CityName AS DestCityName, a.AirframeFlights
FROM loaded_fact f
LEFT JOIN carriers c ON c.CarrierID = f.CarrierID
LEFT JOIN dim_airport o ON o.AirportID = f.OriginAirportID
LEFT JOIN dim_airport d ON d.AirportID = f.DestAirportID
LEFT JOIN airframes a ON a.TailNumber = f.TailNumber

-- Every non-NULL raw value a strict typed projection rejects, with its row count.
WITH d AS (SELECT * FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'), f AS (
SELECT 'FlightDate' AS ColumnName, FlightDate AS RawText FROM d WHERE FlightDate IS NOT NULL AND NOT (regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FlightDate AS DATE) IS NOT NULL)
UNION ALL SELECT 'DOT_ID_Reporting_Airline' AS ColumnName, DOT_ID_Reporting_Airline AS RawText FROM d WHERE DOT_ID_Reporting_Airline IS NOT NULL AND (CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END) IS NULL
UNION ALL SELECT 'Flight_Number_Reporting_Airline' AS ColumnName, Flight_Number_Reporting_Airline AS RawText FROM d WHERE Flight_Number_Reporting_Airline IS NOT NULL AND (CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline) AS INTEGER) END) IS NULL
UNION ALL SELECT 'OriginAirportID' AS ColumnName, OriginAirportID AS RawText FROM d WHERE OriginAirportID IS NOT NULL AND (CASE WHEN regexp_full_match(trim(OriginAirportID), '[+-]?[0-9]+') THEN TRY_CAST(trim(OriginAirportID) AS INTEGER) END) IS NULL
UNION ALL SELECT 'DestAirportID' AS ColumnName, DestAirportID AS RawText FROM d WHERE DestAirportID IS NOT NULL AND (CASE WHEN regexp_full_match(trim(DestAirportID), '[+-]?[0-9]+') THEN TRY_CAST(trim(DestAirportID) AS INTEGER) END) IS NULL
UNION ALL SELECT 'DepDelay' AS ColumnName, DepDelay AS RawText FROM d WHERE DepDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DepDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'ArrDelay' AS ColumnName, ArrDelay AS RawText FROM d WHERE ArrDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'TaxiOut' AS ColumnName, TaxiOut AS RawText FROM d WHERE TaxiOut IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'TaxiIn' AS ColumnName, TaxiIn AS RawText FROM d WHERE TaxiIn IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'AirTime' AS ColumnName, AirTime AS RawText FROM d WHERE AirTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(AirTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'CRSElapsedTime' AS ColumnName, CRSElapsedTime AS RawText FROM d WHERE CRSElapsedTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'ActualElapsedTime' AS ColumnName, ActualElapsedTime AS RawText FROM d WHERE ActualElapsedTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'Distance' AS ColumnName, Distance AS RawText FROM d WHERE Distance IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(Distance) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'CarrierDelay' AS ColumnName, CarrierDelay AS RawText FROM d WHERE CarrierDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'WeatherDelay' AS ColumnName, WeatherDelay AS RawText FROM d WHERE WeatherDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'NASDelay' AS ColumnName, NASDelay AS RawText FROM d WHERE NASDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(NASDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'SecurityDelay' AS ColumnName, SecurityDelay AS RawText FROM d WHERE SecurityDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'LateAircraftDelay' AS ColumnName, LateAircraftDelay AS RawText FROM d WHERE LateAircraftDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'DivArrDelay' AS ColumnName, DivArrDelay AS RawText FROM d WHERE DivArrDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'DivActualElapsedTime' AS ColumnName, DivActualElapsedTime AS RawText FROM d WHERE DivActualElapsedTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'DivDistance' AS ColumnName, DivDistance AS RawText FROM d WHERE DivDistance IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivDistance) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'TotalAddGTime' AS ColumnName, TotalAddGTime AS RawText FROM d WHERE TotalAddGTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'LongestAddGTime' AS ColumnName, LongestAddGTime AS RawText FROM d WHERE LongestAddGTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'DivAirportLandings' AS ColumnName, DivAirportLandings AS RawText FROM d WHERE DivAirportLandings IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivAirportLandings) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL
UNION ALL SELECT 'Cancelled' AS ColumnName, Cancelled AS RawText FROM d WHERE Cancelled IS NOT NULL AND (TRY_CAST(trim(Cancelled) AS DECIMAL(3,2))) IS NULL
UNION ALL SELECT 'Diverted' AS ColumnName, Diverted AS RawText FROM d WHERE Diverted IS NOT NULL AND (TRY_CAST(trim(Diverted) AS DECIMAL(3,2))) IS NULL
UNION ALL SELECT 'CRSDepTime' AS ColumnName, CRSDepTime AS RawText FROM d WHERE CRSDepTime IS NOT NULL AND (CASE WHEN regexp_full_match(CRSDepTime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(CRSDepTime, 1, 2) AS INTEGER) * 60 + CAST(substr(CRSDepTime, 3, 2) AS INTEGER) END) IS NULL
UNION ALL SELECT 'CRSArrTime' AS ColumnName, CRSArrTime AS RawText FROM d WHERE CRSArrTime IS NOT NULL AND (CASE WHEN regexp_full_match(CRSArrTime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(CRSArrTime, 1, 2) AS INTEGER) * 60 + CAST(substr(CRSArrTime, 3, 2) AS INTEGER) END) IS NULL
UNION ALL SELECT 'WheelsOff' AS ColumnName, WheelsOff AS RawText FROM d WHERE WheelsOff IS NOT NULL AND (CASE WHEN regexp_full_match(WheelsOff, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(WheelsOff, 1, 2) AS INTEGER) * 60 + CAST(substr(WheelsOff, 3, 2) AS INTEGER) END) IS NULL
UNION ALL SELECT 'WheelsOn' AS ColumnName, WheelsOn AS RawText FROM d WHERE WheelsOn IS NOT NULL AND (CASE WHEN regexp_full_match(WheelsOn, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(WheelsOn, 1, 2) AS INTEGER) * 60 + CAST(substr(WheelsOn, 3, 2) AS INTEGER) END) IS NULL
UNION ALL SELECT 'Tail_Number' AS ColumnName, Tail_Number AS RawText FROM d WHERE Tail_Number IS NOT NULL AND length(Tail_Number) > 10
)
SELECT ColumnName, RawText, count(*) AS "Rows" FROM f GROUP BY 1, 2

-- Per converted fact column: raw values present and raw values lost in conversion, over rows the fact keeps.
WITH kept AS (
  SELECT * FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
    AND regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FlightDate AS DATE) IS NOT NULL
)
SELECT 'SchedDepTime' AS FactColumn, 'CRSDepTime' AS RawColumn, count(CRSDepTime) AS RawPresent, count(*) FILTER (WHERE CRSDepTime IS NOT NULL AND (CASE WHEN regexp_full_match(CRSDepTime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(CRSDepTime, 1, 2) AS INTEGER) * 60 + CAST(substr(CRSDepTime, 3, 2) AS INTEGER) END) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'SchedArrTime' AS FactColumn, 'CRSArrTime' AS RawColumn, count(CRSArrTime) AS RawPresent, count(*) FILTER (WHERE CRSArrTime IS NOT NULL AND (CASE WHEN regexp_full_match(CRSArrTime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(CRSArrTime, 1, 2) AS INTEGER) * 60 + CAST(substr(CRSArrTime, 3, 2) AS INTEGER) END) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'WheelsOffTime' AS FactColumn, 'WheelsOff' AS RawColumn, count(WheelsOff) AS RawPresent, count(*) FILTER (WHERE WheelsOff IS NOT NULL AND (CASE WHEN regexp_full_match(WheelsOff, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(WheelsOff, 1, 2) AS INTEGER) * 60 + CAST(substr(WheelsOff, 3, 2) AS INTEGER) END) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'WheelsOnTime' AS FactColumn, 'WheelsOn' AS RawColumn, count(WheelsOn) AS RawPresent, count(*) FILTER (WHERE WheelsOn IS NOT NULL AND (CASE WHEN regexp_full_match(WheelsOn, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(WheelsOn, 1, 2) AS INTEGER) * 60 + CAST(substr(WheelsOn, 3, 2) AS INTEGER) END) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'DepDelay' AS FactColumn, 'DepDelay' AS RawColumn, count(DepDelay) AS RawPresent, count(*) FILTER (WHERE DepDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DepDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'ArrDelay' AS FactColumn, 'ArrDelay' AS RawColumn, count(ArrDelay) AS RawPresent, count(*) FILTER (WHERE ArrDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'TaxiOut' AS FactColumn, 'TaxiOut' AS RawColumn, count(TaxiOut) AS RawPresent, count(*) FILTER (WHERE TaxiOut IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'TaxiIn' AS FactColumn, 'TaxiIn' AS RawColumn, count(TaxiIn) AS RawPresent, count(*) FILTER (WHERE TaxiIn IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'AirTime' AS FactColumn, 'AirTime' AS RawColumn, count(AirTime) AS RawPresent, count(*) FILTER (WHERE AirTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(AirTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'CRSElapsedTime' AS FactColumn, 'CRSElapsedTime' AS RawColumn, count(CRSElapsedTime) AS RawPresent, count(*) FILTER (WHERE CRSElapsedTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'ActualElapsedTime' AS FactColumn, 'ActualElapsedTime' AS RawColumn, count(ActualElapsedTime) AS RawPresent, count(*) FILTER (WHERE ActualElapsedTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'Distance' AS FactColumn, 'Distance' AS RawColumn, count(Distance) AS RawPresent, count(*) FILTER (WHERE Distance IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(Distance) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'CarrierDelay' AS FactColumn, 'CarrierDelay' AS RawColumn, count(CarrierDelay) AS RawPresent, count(*) FILTER (WHERE CarrierDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'WeatherDelay' AS FactColumn, 'WeatherDelay' AS RawColumn, count(WeatherDelay) AS RawPresent, count(*) FILTER (WHERE WeatherDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'NASDelay' AS FactColumn, 'NASDelay' AS RawColumn, count(NASDelay) AS RawPresent, count(*) FILTER (WHERE NASDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(NASDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'SecurityDelay' AS FactColumn, 'SecurityDelay' AS RawColumn, count(SecurityDelay) AS RawPresent, count(*) FILTER (WHERE SecurityDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'LateAircraftDelay' AS FactColumn, 'LateAircraftDelay' AS RawColumn, count(LateAircraftDelay) AS RawPresent, count(*) FILTER (WHERE LateAircraftDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'Cancelled' AS FactColumn, 'Cancelled' AS RawColumn, count(Cancelled) AS RawPresent, count(*) FILTER (WHERE Cancelled IS NOT NULL AND ((TRY_CAST(trim(Cancelled) AS DECIMAL(3,2)) <> 0)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'Diverted' AS FactColumn, 'Diverted' AS RawColumn, count(Diverted) AS RawPresent, count(*) FILTER (WHERE Diverted IS NOT NULL AND ((TRY_CAST(trim(Diverted) AS DECIMAL(3,2)) <> 0)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'DivArrDelay' AS FactColumn, 'DivArrDelay' AS RawColumn, count(DivArrDelay) AS RawPresent, count(*) FILTER (WHERE DivArrDelay IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'DivAirportLandings' AS FactColumn, 'DivAirportLandings' AS RawColumn, count(DivAirportLandings) AS RawPresent, count(*) FILTER (WHERE DivAirportLandings IS NOT NULL AND (CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(DivAirportLandings) AS DECIMAL(9,2))) AS SMALLINT) BETWEEN 0 AND 255 THEN TRY_CAST(trunc(TRY_CAST(trim(DivAirportLandings) AS DECIMAL(9,2))) AS SMALLINT) END) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'DivReachedDest' AS FactColumn, 'DivReachedDest' AS RawColumn, count(DivReachedDest) AS RawPresent, count(*) FILTER (WHERE DivReachedDest IS NOT NULL AND ((TRY_CAST(trim(DivReachedDest) AS DECIMAL(3,2)) <> 0)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'DivActualElapsedTime' AS FactColumn, 'DivActualElapsedTime' AS RawColumn, count(DivActualElapsedTime) AS RawPresent, count(*) FILTER (WHERE DivActualElapsedTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'DivDistance' AS FactColumn, 'DivDistance' AS RawColumn, count(DivDistance) AS RawPresent, count(*) FILTER (WHERE DivDistance IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(DivDistance) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'TotalAddGTime' AS FactColumn, 'TotalAddGTime' AS RawColumn, count(TotalAddGTime) AS RawPresent, count(*) FILTER (WHERE TotalAddGTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept
UNION ALL SELECT 'LongestAddGTime' AS FactColumn, 'LongestAddGTime' AS RawColumn, count(LongestAddGTime) AS RawPresent, count(*) FILTER (WHERE LongestAddGTime IS NOT NULL AND (TRY_CAST(trunc(TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2))) AS SMALLINT)) IS NULL) AS Failed FROM kept

-- Each distinct raw measure, flag or count text with its three lenient conversions.
WITH t AS (
  SELECT DISTINCT v AS RawText FROM (SELECT unnest([DepDelay, ArrDelay, TaxiOut, TaxiIn, AirTime, CRSElapsedTime, ActualElapsedTime, Distance, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, DivArrDelay, DivActualElapsedTime, DivDistance, TotalAddGTime, LongestAddGTime, Cancelled, Diverted, DivReachedDest, DivAirportLandings]) AS v FROM ontime_rows) WHERE v IS NOT NULL
)
SELECT RawText, TRY_CAST(trunc(TRY_CAST(trim(RawText) AS DECIMAL(9,2))) AS SMALLINT) AS AsMinutes, CASE WHEN TRY_CAST(trunc(TRY_CAST(trim(RawText) AS DECIMAL(9,2))) AS SMALLINT) BETWEEN 0 AND 255 THEN TRY_CAST(trunc(TRY_CAST(trim(RawText) AS DECIMAL(9,2))) AS SMALLINT) END AS AsCount, (TRY_CAST(trim(RawText) AS DECIMAL(3,2)) <> 0) AS AsFlag FROM t

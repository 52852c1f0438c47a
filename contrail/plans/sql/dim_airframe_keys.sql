-- Known tails of each month whose tails are all 10 characters or fewer; statistics empty.
WITH t AS (
  SELECT SourceFile[1:11] AS m,
         CASE WHEN rtrim(Tail_Number) <> '' AND upper(rtrim(Tail_Number)) <> 'UNKNOW' THEN Tail_Number END AS TailNumber
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year' AND regexp_matches(SourceFile, '^otp_[0-9]{4}_[0-9]{2}')
)
SELECT DISTINCT TailNumber, CAST(NULL AS DATE) AS FirstFlightDate, CAST(NULL AS DATE) AS LastFlightDate,
       CAST(NULL AS INTEGER) AS TotalFlights, CAST(NULL AS BIGINT) AS TotalBlockMinutes, CAST(NULL AS BIGINT) AS TotalDistance,
       CAST(NULL AS DECIMAL(10,2)) AS AvgBlockMinutesPerCycle, CAST(NULL AS INTEGER) AS MaxContinuousHops,
       CAST(NULL AS DECIMAL(10,2)) AS AvgContinuousHops
FROM t WHERE TailNumber IS NOT NULL AND m NOT IN (SELECT m FROM t WHERE length(TailNumber) > 10)

-- with: _loaded_fact
-- Airframe dimension after the refresh: statistics over flown flights for tails that have them.
, tails AS (
  SELECT DISTINCT _tail AS TailNumber FROM staged
  WHERE _tail IS NOT NULL AND FileMonth IN (SELECT FileMonth FROM month_stats WHERE dated > 0 AND overlong = 0)
), s AS (
  SELECT TailNumber, min(FlightDate) AS FirstFlightDate, max(FlightDate) AS LastFlightDate, CAST(count(*) AS INTEGER) AS TotalFlights,
         CAST(sum(ActualElapsedTime) AS BIGINT) AS TotalBlockMinutes, CAST(sum(Distance) AS BIGINT) AS TotalDistance,
         sum(ActualElapsedTime) AS b, count(ActualElapsedTime) AS n
  FROM loaded_fact WHERE TailNumber IS NOT NULL AND Cancelled = false GROUP BY 1
)
SELECT t.TailNumber, FirstFlightDate, LastFlightDate, TotalFlights, TotalBlockMinutes, TotalDistance,
       CASE WHEN n > 0 THEN CAST(CAST((200 * b + n) // (2 * n) AS DOUBLE) / 100 AS DECIMAL(10,2)) END AS AvgBlockMinutesPerCycle,
       CAST(NULL AS INTEGER) AS MaxContinuousHops, CAST(NULL AS DECIMAL(10,2)) AS AvgContinuousHops
FROM tails t LEFT JOIN s USING (TailNumber)

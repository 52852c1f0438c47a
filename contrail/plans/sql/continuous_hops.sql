-- with: _loaded_fact
-- Per tail, chains of legs each departing where the previous leg landed.
, legs AS (
  SELECT TailNumber, OriginAirportID,
         lag(DestAirportID) OVER (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey) AS prev_dest,
         FlightDate, SchedDepTime, FlightKey
  FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL
), c AS (
  SELECT TailNumber, sum(CASE WHEN prev_dest IS NULL OR prev_dest <> OriginAirportID THEN 1 ELSE 0 END)
           OVER (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey) AS chain
  FROM legs
), l AS (SELECT TailNumber, chain, count(*) AS len FROM c GROUP BY 1, 2)
SELECT TailNumber, CAST(sum(len) AS BIGINT) AS Legs, count(*) AS Chains, CAST(max(len) AS INTEGER) AS MaxContinuousHops,
       CAST(CAST((200 * sum(len) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS DECIMAL(10,2)) AS AvgContinuousHops
FROM l GROUP BY 1

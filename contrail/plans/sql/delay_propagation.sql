-- with: _loaded_fact
-- Late-aircraft delay explained by the same tail's late arrival on the previous connected leg.
, legs AS (
  SELECT *, lag(ArrDelay) OVER w AS p_arr, lag(DestAirportID) OVER w AS p_dest
  FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL
  WINDOW w AS (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey)
), x AS (
  SELECT CarrierID, CAST(year(FlightDate) AS SMALLINT) AS Yr, LateAircraftDelay AS lad,
         CASE WHEN p_dest = OriginAirportID THEN p_arr END AS prev,
         coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0) + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0) AS causes
  FROM legs WHERE LateAircraftDelay IS NOT NULL
)
SELECT CarrierID, Yr, count(*) AS Legs, CAST(sum(lad) AS BIGINT) AS LateAircraftMinutes,
       CAST(sum(CASE WHEN prev > 0 THEN least(lad, prev) ELSE 0 END) AS BIGINT) AS ExplainedMinutes,
       CAST(sum(CASE WHEN prev > 0 THEN least(lad, prev) ELSE 0 END) AS DOUBLE) / nullif(sum(lad), 0) AS ExplainedShare,
       CAST(sum(lad) AS DOUBLE) / nullif(sum(causes), 0) AS CauseShare
FROM x GROUP BY 1, 2

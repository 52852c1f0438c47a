-- with: _loaded_fact
-- Each late-aircraft delay traced back along the tail's rotation to the leg where the chain began.
, legs AS (
  SELECT *, row_number() OVER w AS seq,
         max(CASE WHEN LateAircraftDelay IS NULL OR LateAircraftDelay <= 0 THEN 1 END) OVER w IS NULL AS no_quiet_yet
  FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL
  WINDOW w AS (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey)
), q AS (
  SELECT *, max(CASE WHEN LateAircraftDelay IS NULL OR LateAircraftDelay <= 0 THEN seq END)
              OVER (PARTITION BY TailNumber ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quiet
  FROM legs
), r AS (
  SELECT TailNumber, seq, FlightKey AS RootFlightKey,
         CASE WHEN greatest(coalesce(CarrierDelay, 0), coalesce(WeatherDelay, 0), coalesce(NASDelay, 0), coalesce(SecurityDelay, 0), coalesce(LateAircraftDelay, 0)) <= 0 THEN NULL
              WHEN coalesce(CarrierDelay, 0) = greatest(coalesce(CarrierDelay, 0), coalesce(WeatherDelay, 0), coalesce(NASDelay, 0), coalesce(SecurityDelay, 0), coalesce(LateAircraftDelay, 0)) THEN 'Carrier'
              WHEN coalesce(WeatherDelay, 0) = greatest(coalesce(WeatherDelay, 0), coalesce(NASDelay, 0), coalesce(SecurityDelay, 0), coalesce(LateAircraftDelay, 0)) THEN 'Weather'
              WHEN coalesce(NASDelay, 0) = greatest(coalesce(NASDelay, 0), coalesce(SecurityDelay, 0), coalesce(LateAircraftDelay, 0)) THEN 'NAS'
              WHEN coalesce(SecurityDelay, 0) = greatest(coalesce(SecurityDelay, 0), coalesce(LateAircraftDelay, 0)) THEN 'Security'
              ELSE 'LateAircraft' END AS RootCause
  FROM legs
)
SELECT q.FlightKey, q.TailNumber, r.RootFlightKey, CAST(q.seq - coalesce(q.quiet, 1) AS INTEGER) AS Depth, r.RootCause
FROM q JOIN r ON r.TailNumber = q.TailNumber AND r.seq = coalesce(q.quiet, 1)
WHERE q.LateAircraftDelay > 0

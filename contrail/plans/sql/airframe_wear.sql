-- with: _loaded_fact
-- Per tail over flown flights: utilisation per active day.
, g AS (
  SELECT TailNumber, count(DISTINCT FlightDate) AS ActiveDays, count(*) AS Cycles,
         coalesce(sum(ActualElapsedTime), 0) AS block, sum(Distance) AS dist,
         CAST(date_diff('day', min(FlightDate), max(FlightDate)) + 1 AS INTEGER) AS SpanDays
  FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL GROUP BY 1
)
SELECT TailNumber, ActiveDays, Cycles, CAST(Cycles AS DOUBLE) / ActiveDays AS CyclesPerDay,
       CAST(block AS DOUBLE) / ActiveDays AS BlockMinutesPerDay, CAST(dist AS DOUBLE) / Cycles AS DistancePerCycle,
       SpanDays, CAST(ActiveDays AS DOUBLE) / SpanDays AS Utilisation
FROM g

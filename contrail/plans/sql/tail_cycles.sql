-- with: _loaded_fact
-- Per tail, NULL tail included: date range, cycles, minutes, distance and whole minutes per cycle.
SELECT TailNumber, min(FlightDate) AS FirstFlight, max(FlightDate) AS LastFlight, count(*) AS Cycles,
       CAST(sum(ActualElapsedTime) AS BIGINT) AS MinutesFlown, CAST(sum(Distance) AS BIGINT) AS DistanceFlown,
       CAST(trunc(sum(ActualElapsedTime) / count(*)) AS BIGINT) AS MinutesPerCycle
FROM loaded_fact GROUP BY 1

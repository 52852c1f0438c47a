-- with: _typed_rows
-- Flight keys occurring more than once among all typed rows, with distinct full-row versions.
, v AS (SELECT FlightKey, FlightDate, CarrierID, OriginAirportID, DestAirportID, TailNumber, FlightNumber, SchedDepTime, SchedArrTime, WheelsOffTime, WheelsOnTime, DepDelay, ArrDelay, TaxiOut, TaxiIn, AirTime, CRSElapsedTime, ActualElapsedTime, Distance, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, Cancelled, Diverted, DivArrDelay, DivAirportLandings, DivReachedDest, DivActualElapsedTime, DivDistance, TotalAddGTime, LongestAddGTime, FlightMonth, count(*) AS n FROM typed_all GROUP BY ALL)
SELECT FlightKey, CAST(sum(n) AS BIGINT) AS Occurrences, count(*) AS DistinctVersions, CAST(0 AS BIGINT) AS StoredRows
FROM v GROUP BY FlightKey HAVING sum(n) > 1

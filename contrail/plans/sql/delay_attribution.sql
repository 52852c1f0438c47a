-- with: _loaded_fact
-- Minutes and share of the five recorded causes per carrier and year.
, g AS (
  SELECT CarrierID, CAST(year(FlightDate) AS SMALLINT) AS Yr,
         CAST(coalesce(sum(CarrierDelay), 0) AS BIGINT) AS Carrier, CAST(coalesce(sum(WeatherDelay), 0) AS BIGINT) AS Weather,
         CAST(coalesce(sum(NASDelay), 0) AS BIGINT) AS NAS, CAST(coalesce(sum(SecurityDelay), 0) AS BIGINT) AS Security,
         CAST(coalesce(sum(LateAircraftDelay), 0) AS BIGINT) AS LateAircraft
  FROM loaded_fact GROUP BY 1, 2
), t AS (
  SELECT *, Carrier + Weather + NAS + Security + LateAircraft AS TotalMinutes FROM g
), l AS (
  SELECT CarrierID, Yr, TotalMinutes, Cause, Minutes
  FROM t UNPIVOT (Minutes FOR Cause IN (Carrier, Weather, NAS, Security, LateAircraft))
)
SELECT CarrierID, Yr, Cause, Minutes, TotalMinutes, CAST(Minutes AS DOUBLE) / nullif(TotalMinutes, 0) AS Share FROM l

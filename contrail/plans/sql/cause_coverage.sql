-- with: _loaded_fact
-- Per month, late arrivals by how their cause breakdown is recorded.
, l AS (
  SELECT FlightMonth, ArrDelay,
         greatest(coalesce(CarrierDelay, 0), coalesce(WeatherDelay, 0), coalesce(NASDelay, 0), coalesce(SecurityDelay, 0), coalesce(LateAircraftDelay, 0)) > 0 AS anypos,
         (CarrierDelay = 0 AND WeatherDelay = 0 AND NASDelay = 0 AND SecurityDelay = 0 AND LateAircraftDelay = 0) IS TRUE AS allzero,
         (CarrierDelay IS NULL AND WeatherDelay IS NULL AND NASDelay IS NULL AND SecurityDelay IS NULL AND LateAircraftDelay IS NULL) AS allnull,
         coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0) + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0) AS total
  FROM loaded_fact WHERE Cancelled = false AND ArrDelay >= 15
)
SELECT FlightMonth, count(*) AS LateArrivals, count(*) FILTER (WHERE anypos) AS WithCauses,
       count(*) FILTER (WHERE allzero) AS ZeroFilled, count(*) FILTER (WHERE allnull) AS Missing,
       count(*) FILTER (WHERE NOT anypos AND NOT allzero AND NOT allnull) AS Other,
       count(*) FILTER (WHERE anypos AND total <> ArrDelay) AS Mismatched
FROM l GROUP BY 1

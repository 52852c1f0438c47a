-- with: _typed_rows
-- Fact rows whose date, carrier, origin or destination has no dimension row (carriers: the registry only).
, span AS (SELECT min(FlightDate) AS lo, max(FlightDate) AS hi FROM typed_all)
, airports AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS INTEGER) END AS AirportID
  FROM (SELECT unnest([{'id': OriginAirportID}, {'id': DestAirportID}]) AS r FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year')
)
SELECT 'date' AS Reference, strftime(FlightDate, '%Y-%m-%d') AS KeyValue, count(*) AS "Rows" FROM typed_all, span
WHERE FlightDate IS NULL OR FlightDate < lo OR FlightDate > hi GROUP BY 2
UNION ALL
SELECT 'carrier', CAST(CarrierID AS VARCHAR), count(*) FROM typed_all
WHERE CarrierID IS NULL OR CarrierID NOT IN (SELECT CarrierID FROM carrier_registry) GROUP BY 2
UNION ALL
SELECT 'origin', CAST(OriginAirportID AS VARCHAR), count(*) FROM typed_all
WHERE OriginAirportID IS NULL OR OriginAirportID NOT IN (SELECT AirportID FROM airports WHERE AirportID IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'destination', CAST(DestAirportID AS VARCHAR), count(*) FROM typed_all
WHERE DestAirportID IS NULL OR DestAirportID NOT IN (SELECT AirportID FROM airports WHERE AirportID IS NOT NULL) GROUP BY 2

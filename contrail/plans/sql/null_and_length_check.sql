-- with: _typed_rows
-- Rule violations: NULL required fact columns and text longer than the declared widths.
, air AS (
  SELECT unnest([{'code': Origin, 'city': OriginCityName, 'sname': OriginStateName},
                 {'code': Dest, 'city': DestCityName, 'sname': DestStateName}]) AS r
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
)
SELECT 'fact_flight' AS TableName, 'FlightKey' AS ColumnName, 'not_null' AS Rule, count(*) FILTER (WHERE FlightKey IS NULL) AS Violations FROM typed_all
UNION ALL SELECT 'fact_flight', 'FlightDate', 'not_null', count(*) FILTER (WHERE FlightDate IS NULL) FROM typed_all
UNION ALL SELECT 'fact_flight', 'CarrierID', 'not_null', count(*) FILTER (WHERE CarrierID IS NULL) FROM typed_all
UNION ALL SELECT 'fact_flight', 'OriginAirportID', 'not_null', count(*) FILTER (WHERE OriginAirportID IS NULL) FROM typed_all
UNION ALL SELECT 'fact_flight', 'DestAirportID', 'not_null', count(*) FILTER (WHERE DestAirportID IS NULL) FROM typed_all
UNION ALL SELECT 'fact_flight', 'TailNumber', 'max_length', count(*) FILTER (WHERE length(TailNumber) > 10) FROM typed_all
UNION ALL SELECT 'dim_airport', 'IATA', 'max_length', count(*) FILTER (WHERE length(r.code) > 5) FROM air
UNION ALL SELECT 'dim_airport', 'CityName', 'max_length', count(*) FILTER (WHERE length(r.city) > 50) FROM air
UNION ALL SELECT 'dim_airport', 'StateName', 'max_length', count(*) FILTER (WHERE length(r.sname) > 30) FROM air

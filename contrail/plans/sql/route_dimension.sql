-- with: _loaded_fact
-- Directed routes with a 64-bit key from SHA-256 of 'origin|destination'.
, r AS (
  SELECT OriginAirportID, DestAirportID, count(*) AS Flights, max(Distance) AS Distance,
         min(FlightDate) AS FirstFlightDate, max(FlightDate) AS LastFlightDate,
         CAST(CAST(('0x' || right(sha256(CAST(OriginAirportID AS VARCHAR) || '|' || CAST(DestAirportID AS VARCHAR)), 16)) AS UBIGINT) AS HUGEINT) AS u
  FROM loaded_fact GROUP BY 1, 2
)
SELECT CAST(CASE WHEN u >= CAST(9223372036854775808 AS HUGEINT) THEN u - CAST(18446744073709551616 AS HUGEINT) ELSE u END AS BIGINT) AS RouteKey,
       OriginAirportID, DestAirportID, Flights, Distance, FirstFlightDate, LastFlightDate
FROM r

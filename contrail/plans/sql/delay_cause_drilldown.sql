-- with: _loaded_fact
-- Minutes per delay cause by level, entity and season, and the dominant cause.
, f AS (
  SELECT *, 'Q' || quarter(FlightDate) AS q, coalesce(CarrierDelay, 0) AS c, coalesce(WeatherDelay, 0) AS w, coalesce(NASDelay, 0) AS n,
         coalesce(SecurityDelay, 0) AS s, coalesce(LateAircraftDelay, 0) AS l
  FROM loaded_fact
), e AS (
  SELECT c, w, n, s, l, unnest([q, 'all']) AS Season, x.level AS Level, x.entity AS Entity
  FROM (SELECT *, unnest([{'level': 'network', 'entity': 'all'}, {'level': 'carrier', 'entity': CarrierID::VARCHAR},
                          {'level': 'airport', 'entity': OriginAirportID::VARCHAR},
                          {'level': 'route', 'entity': OriginAirportID || '|' || DestAirportID}]) AS x
        FROM f WHERE greatest(c, w, n, s, l) > 0)
), t AS (
  SELECT Level, Entity, Season, count(*) AS Flights, sum(c) AS c, sum(w) AS w, sum(n) AS n, sum(s) AS s, sum(l) AS l FROM e GROUP BY ALL
)
SELECT Level, Entity, Season, Flights, c AS CarrierMinutes, w AS WeatherMinutes, n AS NASMinutes, s AS SecurityMinutes, l AS LateAircraftMinutes,
       CASE greatest(c, w, n, s, l) WHEN c THEN 'Carrier' WHEN w THEN 'Weather' WHEN n THEN 'NAS' WHEN s THEN 'Security' ELSE 'LateAircraft' END AS DominantCause,
       greatest(c, w, n, s, l) / nullif(c + w + n + s + l, 0) AS DominantShare
FROM t

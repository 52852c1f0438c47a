-- One row per distinct airport version record, city without its last four characters.
WITH s AS (
  SELECT unnest([
    {'seq': OriginAirportSeqID, 'mkt': OriginCityMarketID, 'code': Origin, 'city': OriginCityName, 'wac': OriginWac, 'fips': OriginStateFips, 'st': OriginState, 'sname': OriginStateName},
    {'seq': DestAirportSeqID, 'mkt': DestCityMarketID, 'code': Dest, 'city': DestCityName, 'wac': DestWac, 'fips': DestStateFips, 'st': DestState, 'sname': DestStateName}]) AS r
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
), t AS (
  SELECT CASE WHEN regexp_full_match(trim(r.seq), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.seq) AS INTEGER) END AS AirportSeqID,
         CASE WHEN regexp_full_match(trim(r.mkt), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.mkt) AS INTEGER) END AS CityMarketID,
         r.code AS IATA,
         CASE WHEN length(r.city) >= 4 THEN left(r.city, length(r.city) - 4) END AS CityName,
         TRY_CAST(CASE WHEN regexp_full_match(trim(r.wac), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.wac) AS INTEGER) END AS SMALLINT) AS WAC,
         TRY_CAST(CASE WHEN regexp_full_match(trim(r.fips), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.fips) AS INTEGER) END AS SMALLINT) AS StateFips,
         r.st AS State, r.sname AS StateName
  FROM s
)
SELECT DISTINCT * FROM t WHERE AirportSeqID IS NOT NULL AND CityMarketID IS NOT NULL AND WAC IS NOT NULL AND StateFips IS NOT NULL

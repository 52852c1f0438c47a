-- Airports of the airport dimension whose whole city name matches '%port%', ignoring case.
WITH staged AS (
  SELECT CAST(substr(SourceFile, 5, 4) AS INTEGER) * 100 + CAST(substr(SourceFile, 10, 2) AS INTEGER) AS FileMonth, *
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year' AND regexp_matches(SourceFile, '^otp_[0-9]{4}_[0-9]{2}')
), roles AS (
  SELECT FileMonth, r.* FROM (
    SELECT FileMonth, unnest([
      {'id': OriginAirportID, 'code': Origin, 'city': OriginCityName, 'fips': OriginStateFips, 'sname': OriginStateName},
      {'id': DestAirportID, 'code': Dest, 'city': DestCityName, 'fips': DestStateFips, 'sname': DestStateName}]) AS r
    FROM staged)
), per_month AS (
  SELECT FileMonth, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS AirportID, max(code COLLATE "C") AS IATA, max(city COLLATE "C") AS CityName,
         max(fips COLLATE "C") AS fips, max(sname COLLATE "C") AS StateName
  FROM roles GROUP BY ALL HAVING AirportID IS NOT NULL
), first AS (
  SELECT AirportID, arg_min({'IATA': IATA, 'CityName': CityName, 'fips': fips, 'StateName': StateName}, FileMonth) AS a
  FROM per_month GROUP BY AirportID
), dim AS (SELECT AirportID AS AirportID, CAST(NULL AS INTEGER) AS AirportSeqID, CAST(NULL AS INTEGER) AS CityMarketID, a.IATA, a.CityName,
       CAST(NULL AS SMALLINT) AS WAC, TRY_CAST(a.fips AS SMALLINT) AS StateFips, CAST(NULL AS VARCHAR) AS State, a.StateName
FROM first)
SELECT AirportID, IATA, CityName, StateName FROM dim WHERE CityName ILIKE '%port%'

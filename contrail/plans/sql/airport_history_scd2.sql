-- Airport versions with validity ranges: a version starts where the day's (code, city, sequence id) changes.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS dt,
         unnest([{'id': OriginAirportID, 'code': Origin, 'city': OriginCityName, 'seq': OriginAirportSeqID},
                 {'id': DestAirportID, 'code': Dest, 'city': DestCityName, 'seq': DestAirportSeqID}]) AS r
  FROM ontime_rows
), c AS (
  SELECT dt, CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS INTEGER) END AS AirportID,
         upper(trim(r.code)) AS code, nullif(trim(r.city), '') AS city,
         CASE WHEN regexp_full_match(trim(r.seq), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.seq) AS INTEGER) END AS seq
  FROM d WHERE dt IS NOT NULL
), daily AS (
  SELECT AirportID, dt, max(code COLLATE "C") AS IATA, max(city COLLATE "C") AS CityName, max(seq) AS AirportSeqID
  FROM c WHERE AirportID IS NOT NULL GROUP BY 1, 2
), marked AS (
  SELECT *, lag({'a': IATA, 'b': CityName, 'c': AirportSeqID}) OVER (PARTITION BY AirportID ORDER BY dt) AS prev
  FROM daily
), starts AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM {'a': IATA, 'b': CityName, 'c': AirportSeqID}
)
SELECT AirportID, CAST(row_number() OVER w AS INTEGER) AS VersionNo, IATA, CityName, AirportSeqID, dt AS ValidFrom,
       CAST(lead(dt) OVER w - INTERVAL 1 DAY AS DATE) AS ValidTo, lead(dt) OVER w IS NULL AS IsCurrent
FROM starts WINDOW w AS (PARTITION BY AirportID ORDER BY dt)

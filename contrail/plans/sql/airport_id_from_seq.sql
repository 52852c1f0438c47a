-- Stable airport id from the first five digits of the sequence id, beside the given id.
WITH s AS (
  SELECT unnest([
      {'seq': OriginAirportSeqID, 'id': OriginAirportID},
      {'seq': DestAirportSeqID, 'id': DestAirportID}]) AS r
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
), t AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(r.seq), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.seq) AS INTEGER) END AS AirportSeqID,
                  CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS INTEGER) END AS AirportID
  FROM s
)
SELECT AirportSeqID, AirportID, TRY_CAST(left(CAST(AirportSeqID AS VARCHAR), 5) AS INTEGER) AS DerivedID,
       CASE WHEN AirportID IS NOT NULL THEN TRY_CAST(left(CAST(AirportSeqID AS VARCHAR), 5) AS INTEGER) = AirportID END AS Matches
FROM t WHERE AirportSeqID IS NOT NULL

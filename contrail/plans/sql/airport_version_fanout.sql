-- Distinct airport ids per sequence id, and distinct sequence ids per airport id.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(trim(r.seq), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.seq) AS INTEGER) END AS s
  FROM (SELECT unnest([{'id': OriginAirportID, 'seq': OriginAirportSeqID}, {'id': DestAirportID, 'seq': DestAirportSeqID}]) AS r
        FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year')
), k AS (SELECT * FROM s WHERE a IS NOT NULL AND s IS NOT NULL)
SELECT 'seq_to_id' AS Direction, s AS KeyValue, count(DISTINCT a) AS Dependents, count(*) AS "Rows" FROM k GROUP BY s
UNION ALL SELECT 'id_to_seq', a, count(DISTINCT s), count(*) FROM k GROUP BY a

-- with: _loaded_fact
-- Per carrier, its (origin, tail) sightings listed in code-point order, a tail once per origin.
, t AS (SELECT DISTINCT CarrierID, OriginAirportID, TailNumber FROM loaded_fact)
SELECT CarrierID,
       CASE WHEN count(TailNumber) > 0 THEN string_agg(TailNumber, ', ' ORDER BY TailNumber COLLATE "C") END AS TailNumbers,
       count(TailNumber) AS TotalAirframes
FROM t GROUP BY 1

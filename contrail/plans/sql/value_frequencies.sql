-- Frequencies of raw values per profiling expression, NULL as a value.
WITH r AS (SELECT * FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year')
SELECT 'Cancelled' AS Expression, Cancelled AS Value, count(*) AS "Rows" FROM r GROUP BY 2
UNION ALL SELECT 'CancellationCode', CancellationCode, count(*) FROM r GROUP BY 2
UNION ALL SELECT 'Flights', Flights, count(*) FROM r GROUP BY 2
UNION ALL SELECT 'tail_length', CAST(length(rtrim(Tail_Number)) AS VARCHAR), count(*) FROM r GROUP BY 2
UNION ALL SELECT 'diversion', concat_ws('|', coalesce(Diverted, 'NULL'), coalesce(DivAirportLandings, 'NULL'),
       coalesce(DivReachedDest, 'NULL'), coalesce(DivActualElapsedTime, 'NULL'), coalesce(DivArrDelay, 'NULL'),
       coalesce(DivDistance, 'NULL')), count(*) FROM r GROUP BY 2

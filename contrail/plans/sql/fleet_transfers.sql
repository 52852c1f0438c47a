-- with: _loaded_fact
-- Tails flown by two or more carriers, each carrier's dates, in order of first use.
, p AS (
  SELECT TailNumber, CarrierID, min(FlightDate) AS FirstDate, max(FlightDate) AS LastDate, count(*) AS Flights
  FROM loaded_fact WHERE TailNumber IS NOT NULL GROUP BY 1, 2
)
SELECT TailNumber, CarrierID, CAST(row_number() OVER (PARTITION BY TailNumber ORDER BY FirstDate, CarrierID) AS INTEGER) AS Sequence,
       FirstDate, LastDate, Flights
FROM p WHERE TailNumber IN (SELECT TailNumber FROM p GROUP BY 1 HAVING count(*) >= 2)

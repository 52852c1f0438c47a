-- Raw tail numbers with the warehouse tail, an over-length flag and row counts.
WITH t AS (
  SELECT Tail_Number AS RawTail, count(*) AS Flights FROM ontime_rows
  WHERE Tail_Number IS NOT NULL GROUP BY Tail_Number
), w AS (
  SELECT RawTail, Flights,
         CASE WHEN rtrim(RawTail) = '' OR upper(rtrim(RawTail)) = 'UNKNOW' THEN NULL ELSE RawTail END AS TailNumber
  FROM t
)
SELECT RawTail, TailNumber, CASE WHEN TailNumber IS NOT NULL THEN length(TailNumber) > 10 END AS OverLong, Flights
FROM w

-- with: _loaded_fact
-- On-time arrival share of the busiest carrier beside the all-carrier share, per month.
, focus AS (SELECT CarrierID FROM loaded_fact GROUP BY 1 ORDER BY count(*) DESC, CarrierID LIMIT 1)
, g AS (
  SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth,
         count(*) FILTER (WHERE f) AS f_rows,
         CAST(count(*) FILTER (WHERE f AND Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE f AND Cancelled = false), 0) AS fs,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS BaselineShare
  FROM (SELECT *, CarrierID = (SELECT CarrierID FROM focus) AS f FROM loaded_fact) GROUP BY 1, 2
)
SELECT Yr, Mnth, CASE WHEN f_rows > 0 THEN fs END AS FocusShare, BaselineShare,
       CASE WHEN f_rows > 0 THEN fs END - BaselineShare AS Difference
FROM g

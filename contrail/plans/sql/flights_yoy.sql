-- with: _loaded_fact
-- Flights per carrier and month beside the same month one year earlier.
, c AS (
  SELECT CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(month(FlightDate) AS SMALLINT) AS Mnth, CarrierID, count(*) AS n
  FROM loaded_fact GROUP BY 1, 2, 3
)
SELECT c.Yr, c.Mnth, c.CarrierID, c.n AS FlightsCY, p.n AS FlightsPY,
       CAST(c.n - p.n AS DOUBLE) / nullif(p.n, 0) AS YoYPct
FROM c LEFT JOIN c p ON p.Yr = c.Yr - 1 AND p.Mnth = c.Mnth AND p.CarrierID IS NOT DISTINCT FROM c.CarrierID

-- with: _loaded_fact
-- Reliability per airline family and year; a merged carrier counts under the airline it merged into.
, survivors AS (SELECT Code, CarrierID, MergedInto FROM carrier_registry WHERE ActiveThrough IS NULL)
, fam AS (
  SELECT r.CarrierID, coalesce(s3.CarrierID, s2.CarrierID, s1.CarrierID, r.CarrierID) AS FamilyID
  FROM carrier_registry r
  LEFT JOIN survivors s1 ON s1.Code = r.MergedInto
  LEFT JOIN survivors s2 ON s2.Code = s1.MergedInto AND s1.CarrierID IS NOT NULL
  LEFT JOIN survivors s3 ON s3.Code = s2.MergedInto AND s2.CarrierID IS NOT NULL
)
SELECT CAST(coalesce(fam.FamilyID, f.CarrierID) AS INTEGER) AS FamilyID, CAST(year(FlightDate) AS SMALLINT) AS Yr, count(*) AS Flights,
       CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE) / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeArrivalShare,
       CAST(count(*) FILTER (WHERE Cancelled) AS DOUBLE) / count(*) AS CancellationRate,
       count(DISTINCT f.CarrierID) AS Members
FROM loaded_fact f LEFT JOIN fam ON fam.CarrierID = f.CarrierID GROUP BY 1, 2

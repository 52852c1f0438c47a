-- with: _loaded_fact
-- Routes of each month beside those of the same month in the first year.
, r AS (
  SELECT year(FlightDate) AS Yr, month(FlightDate) AS Mnth, OriginAirportID AS o, DestAirportID AS d, count(*) AS n
  FROM loaded_fact WHERE Cancelled = false GROUP BY ALL
), s AS (
  SELECT *, n / sum(n) OVER (PARTITION BY Yr, Mnth) AS share FROM r
), base AS (
  SELECT * FROM s WHERE Yr = (SELECT min(Yr) FROM s)
), sizes AS (
  SELECT Mnth, count(*) AS routes FROM base GROUP BY Mnth
)
SELECT s.Yr, s.Mnth, count(*) AS Routes,
       CASE WHEN any_value(sizes.routes) IS NOT NULL THEN count(base.share) END AS KeptRoutes,
       CASE WHEN any_value(sizes.routes) IS NOT NULL THEN count(*) - count(base.share) END AS NewRoutes,
       any_value(sizes.routes) - count(base.share) AS LostRoutes,
       CASE WHEN any_value(sizes.routes) IS NOT NULL
            THEN coalesce(sum(CASE WHEN base.share IS NOT NULL THEN least(s.share, base.share) END), 0) END AS ShapeOverlap
FROM s LEFT JOIN base ON s.Mnth = base.Mnth AND s.o = base.o AND s.d = base.d LEFT JOIN sizes ON s.Mnth = sizes.Mnth
GROUP BY s.Yr, s.Mnth

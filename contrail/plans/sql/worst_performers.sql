-- with: _loaded_fact
-- The ten origin airports with the lowest on-time arrival share.
, per_airport AS (
  SELECT OriginAirportID,
         count(*) FILTER (WHERE Cancelled = false) AS FlownFlights,
         CAST(count(*) FILTER (WHERE Cancelled = false AND abs(ArrDelay) <= 10) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE Cancelled = false), 0) AS OnTimeShare
  FROM loaded_fact GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY OnTimeShare, p.OriginAirportID) AS INTEGER) AS Rank,
       p.OriginAirportID, a.IATA, FlownFlights, OnTimeShare
FROM per_airport p LEFT JOIN dim_airport a ON a.AirportID = p.OriginAirportID
WHERE FlownFlights >= 1 AND OnTimeShare IS NOT NULL
ORDER BY OnTimeShare, p.OriginAirportID LIMIT 10

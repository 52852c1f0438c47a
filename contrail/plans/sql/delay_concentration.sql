-- with: _loaded_fact
-- Origin airports ranked by positive arrival-delay minutes, with shares and cumulative share.
, a AS (
  SELECT OriginAirportID, CAST(coalesce(sum(ArrDelay) FILTER (WHERE ArrDelay > 0), 0) AS BIGINT) AS DelayMinutes
  FROM loaded_fact GROUP BY 1
)
SELECT CAST(row_number() OVER o AS INTEGER) AS Rank, OriginAirportID, DelayMinutes,
       CAST(DelayMinutes AS DOUBLE) / nullif(sum(DelayMinutes) OVER (), 0) AS Share,
       CAST(sum(DelayMinutes) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / nullif(sum(DelayMinutes) OVER (), 0) AS CumulativeShare
FROM a WINDOW o AS (ORDER BY DelayMinutes DESC, OriginAirportID)

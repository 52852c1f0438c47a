-- with: _loaded_fact
-- Minimum, interpolated quartiles and maximum of arrival delay per origin airport over flown flights.
SELECT OriginAirportID, count(*) AS "Values", CAST(min(ArrDelay) AS DOUBLE) AS MinDelay,
       quantile_cont(ArrDelay, 0.25) AS Q1, quantile_cont(ArrDelay, 0.5) AS Median,
       quantile_cont(ArrDelay, 0.75) AS Q3, CAST(max(ArrDelay) AS DOUBLE) AS MaxDelay
FROM loaded_fact WHERE Cancelled = false AND ArrDelay IS NOT NULL GROUP BY 1

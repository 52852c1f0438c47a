-- Distinct raw clock texts with minutes after midnight and HH:mm:ss rendering.
WITH texts AS (
  SELECT DISTINCT t AS RawText FROM (
    SELECT unnest([CRSDepTime, DepTime, WheelsOff, WheelsOn, CRSArrTime, ArrTime]) AS t FROM ontime_rows
  ) WHERE t IS NOT NULL
), m AS (
  SELECT RawText,
         CASE WHEN regexp_full_match(RawText, '([01][0-9]|2[0-3])[0-5][0-9]')
              THEN CAST(substr(RawText, 1, 2) AS INTEGER) * 60 + CAST(substr(RawText, 3, 2) AS INTEGER) END AS Minutes
  FROM texts
)
SELECT RawText, Minutes,
       CASE WHEN Minutes IS NOT NULL THEN lpad(CAST(Minutes // 60 AS VARCHAR), 2, '0') || ':' ||
            lpad(CAST(Minutes % 60 AS VARCHAR), 2, '0') || ':00' END AS Clock
FROM m

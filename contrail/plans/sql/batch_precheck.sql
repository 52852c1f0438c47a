-- The default month's batch (2004-02): rows, dated rows, date range, rows in the month, error code.
WITH b AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(FlightDate AS DATE) END AS d
  FROM ontime_rows
  WHERE starts_with(SourceFile, 'otp_2004_02') AND "Year" IS NOT NULL AND "Year" <> 'Year'
), a AS (
  SELECT count(*) AS BatchRows, count(d) AS DatedRows, min(d) AS MinDate, max(d) AS MaxDate,
         count(*) FILTER (WHERE d >= DATE '2004-02-01' AND d < DATE '2004-03-01') AS InMonthRows
  FROM b
)
SELECT BatchRows, DatedRows, MinDate, MaxDate, InMonthRows,
       CAST(CASE WHEN DatedRows = 0 THEN 50002 WHEN InMonthRows = 0 THEN 50001 END AS INTEGER) AS ErrorCode
FROM a

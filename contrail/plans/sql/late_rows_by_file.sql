-- Per source file, rows dated outside the file's month.
WITH r AS (
  SELECT SourceFile,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS d,
         CASE WHEN regexp_matches(SourceFile, '^otp_[0-9]{4}_[0-9]{2}')
              THEN CAST(substr(SourceFile, 5, 4) AS INTEGER) * 100 + CAST(substr(SourceFile, 10, 2) AS INTEGER) END AS FileMonth
  FROM ontime_rows
), v AS (
  SELECT *, (year(d) * 100 + month(d)) IS DISTINCT FROM FileMonth AS late FROM r WHERE d IS NOT NULL
)
SELECT SourceFile, FileMonth, count(*) AS FileRows, count(*) FILTER (WHERE late) AS LateRows,
       min(d) FILTER (WHERE late) AS EarliestDate, max(d) FILTER (WHERE late) AS LatestDate
FROM v GROUP BY SourceFile, FileMonth HAVING count(*) FILTER (WHERE late) > 0

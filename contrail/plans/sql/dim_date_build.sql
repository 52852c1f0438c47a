-- Calendar over the span of valid flight dates of all data rows.
WITH d AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS d
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
), s AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS FlightDate FROM d
)
SELECT FlightDate, CAST(year(FlightDate) AS SMALLINT) AS Yr, CAST(quarter(FlightDate) AS SMALLINT) AS Qtr,
       CAST(weekofyear(FlightDate) AS SMALLINT) AS WeekOfYear, CAST(month(FlightDate) AS SMALLINT) AS Mnth,
       CAST(day(FlightDate) AS SMALLINT) AS Dt, dayname(FlightDate) AS DayName, monthname(FlightDate) AS MonthName,
       dayofweek(FlightDate) IN (0, 6) AS IsWeekend, false AS IsHoliday
FROM s

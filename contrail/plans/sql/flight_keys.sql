-- Key text and 64-bit key (last 8 bytes of SHA-256, signed) of every dated data row.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(FlightDate AS DATE) END AS _date
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
), k AS (
  SELECT _date AS FlightDate, CRSDepTime,
         concat_ws('|', strftime(_date, '%Y%m%d'),
                   CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END,
                   CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline) AS INTEGER) END,
                   CASE WHEN regexp_full_match(trim(OriginAirportID), '[+-]?[0-9]+') THEN TRY_CAST(trim(OriginAirportID) AS INTEGER) END,
                   CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?[0-9]+') THEN TRY_CAST(trim(CRSDepTime) AS INTEGER) END) AS KeyText
  FROM d WHERE _date IS NOT NULL
), h AS (
  SELECT *, CAST(CAST(('0x' || right(sha256(KeyText), 16)) AS UBIGINT) AS HUGEINT) AS u FROM k
)
SELECT FlightDate, CRSDepTime, KeyText,
       CAST(CASE WHEN u >= CAST(9223372036854775808 AS HUGEINT) THEN u - CAST(18446744073709551616 AS HUGEINT) ELSE u END AS BIGINT) AS FlightKey
FROM h

-- The fact that loading every month in calendar order leaves behind, and the airport dimension.
WITH staged AS (
  SELECT *,
    CASE WHEN regexp_matches(SourceFile, '^otp_[0-9]{4}_[0-9]{2}')
         THEN CAST(substr(SourceFile, 5, 4) AS INTEGER) * 100 + CAST(substr(SourceFile, 10, 2) AS INTEGER) END AS FileMonth,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS _date,
    CASE WHEN rtrim(Tail_Number) <> '' AND upper(rtrim(Tail_Number)) <> 'UNKNOW' THEN Tail_Number END AS _tail
  FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
), keyed AS (
  SELECT *, CAST(CAST(('0x' || right(sha256(concat_ws('|', strftime(_date, '%Y%m%d'), CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END, CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline) AS INTEGER) END, CASE WHEN regexp_full_match(trim(OriginAirportID), '[+-]?[0-9]+') THEN TRY_CAST(trim(OriginAirportID) AS INTEGER) END, CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?[0-9]+') THEN TRY_CAST(trim(CRSDepTime) AS INTEGER) END)), 16)) AS UBIGINT) AS HUGEINT) AS _u
  FROM staged WHERE _date IS NOT NULL AND year(_date) * 100 + month(_date) = FileMonth
), typed AS (
  SELECT FileMonth,
    CAST(CASE WHEN _u >= CAST(9223372036854775808 AS HUGEINT) THEN _u - CAST(18446744073709551616 AS HUGEINT) ELSE _u END AS BIGINT) AS FlightKey,
    _date AS FlightDate,
    CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline) AS INTEGER) END AS CarrierID,
    CASE WHEN regexp_full_match(trim(OriginAirportID), '[+-]?[0-9]+') THEN TRY_CAST(trim(OriginAirportID) AS INTEGER) END AS OriginAirportID,
    CASE WHEN regexp_full_match(trim(DestAirportID), '[+-]?[0-9]+') THEN TRY_CAST(trim(DestAirportID) AS INTEGER) END AS DestAirportID,
    _tail AS TailNumber,
    CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline), '[+-]?[0-9]+') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline) AS INTEGER) END AS FlightNumber,
    CASE WHEN regexp_full_match(CRSDepTime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(CRSDepTime, 1, 2) AS INTEGER) * 60 + CAST(substr(CRSDepTime, 3, 2) AS INTEGER) END AS SchedDepTime,
    CASE WHEN regexp_full_match(CRSArrTime, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(CRSArrTime, 1, 2) AS INTEGER) * 60 + CAST(substr(CRSArrTime, 3, 2) AS INTEGER) END AS SchedArrTime,
    CASE WHEN regexp_full_match(WheelsOff, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(WheelsOff, 1, 2) AS INTEGER) * 60 + CAST(substr(WheelsOff, 3, 2) AS INTEGER) END AS WheelsOffTime,
    CASE WHEN regexp_full_match(WheelsOn, '([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(substr(WheelsOn, 1, 2) AS INTEGER) * 60 + CAST(substr(WheelsOn, 3, 2) AS INTEGER) END AS WheelsOnTime,
    TRY_CAST(trunc(TRY_CAST(trim(DepDelay) AS DECIMAL(9,2))) AS SMALLINT) AS DepDelay,
    TRY_CAST(trunc(TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2))) AS SMALLINT) AS ArrDelay,
    TRY_CAST(trunc(TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2))) AS SMALLINT) AS TaxiOut,
    TRY_CAST(trunc(TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2))) AS SMALLINT) AS TaxiIn,
    TRY_CAST(trunc(TRY_CAST(trim(AirTime) AS DECIMAL(9,2))) AS SMALLINT) AS AirTime,
    TRY_CAST(trunc(TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2))) AS SMALLINT) AS CRSElapsedTime,
    TRY_CAST(trunc(TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2))) AS SMALLINT) AS ActualElapsedTime,
    TRY_CAST(trunc(TRY_CAST(trim(Distance) AS DECIMAL(9,2))) AS SMALLINT) AS Distance,
    TRY_CAST(trunc(TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2))) AS SMALLINT) AS CarrierDelay,
    TRY_CAST(trunc(TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2))) AS SMALLINT) AS WeatherDelay,
    TRY_CAST(trunc(TRY_CAST(trim(NASDelay) AS DECIMAL(9,2))) AS SMALLINT) AS NASDelay,
    TRY_CAST(trunc(TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2))) AS SMALLINT) AS SecurityDelay,
    TRY_CAST(trunc(TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2))) AS SMALLINT) AS LateAircraftDelay,
    TRY_CAST(trunc(TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2))) AS SMALLINT) AS DivArrDelay,
    TRY_CAST(trunc(TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2))) AS SMALLINT) AS DivActualElapsedTime,
    TRY_CAST(trunc(TRY_CAST(trim(DivDistance) AS DECIMAL(9,2))) AS SMALLINT) AS DivDistance,
    TRY_CAST(trunc(TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2))) AS SMALLINT) AS TotalAddGTime,
    TRY_CAST(trunc(TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2))) AS SMALLINT) AS LongestAddGTime,
    (TRY_CAST(trim(Cancelled) AS DECIMAL(3,2)) <> 0) AS Cancelled,
    (TRY_CAST(trim(Diverted) AS DECIMAL(3,2)) <> 0) AS Diverted,
    CAST(year(_date) * 100 + month(_date) AS INTEGER) AS FlightMonth,
    CancellationCode AS RawCancellationCode,
    CRSDepTime AS RawCRSDepTime
  FROM keyed
), month_stats AS (
  SELECT FileMonth, count(_date) AS dated, count(*) FILTER (WHERE length(_tail) > 10) AS overlong
  FROM staged WHERE FileMonth IS NOT NULL GROUP BY FileMonth
), bad_months AS (
  SELECT FileMonth FROM typed GROUP BY FileMonth, FlightKey HAVING count(*) > 1
  UNION SELECT FileMonth FROM typed WHERE CarrierID IS NULL OR OriginAirportID IS NULL OR DestAirportID IS NULL
), good_months AS (
  SELECT FileMonth FROM month_stats WHERE dated > 0 AND overlong = 0 AND FileMonth NOT IN (SELECT FileMonth FROM bad_months)
), loaded_fact AS (
  SELECT * EXCLUDE (FileMonth) FROM typed WHERE FileMonth IN (SELECT FileMonth FROM good_months)
), airport_roles AS (
  SELECT s.FileMonth, CASE WHEN regexp_full_match(trim(r.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.id) AS INTEGER) END AS AirportID,
         r.code AS code, r.city AS city
  FROM (SELECT FileMonth, unnest([{'id': OriginAirportID, 'code': Origin, 'city': OriginCityName},
                                  {'id': DestAirportID, 'code': Dest, 'city': DestCityName}]) AS r
        FROM staged WHERE FileMonth IN (SELECT FileMonth FROM month_stats WHERE dated > 0)) s
), dim_airport AS (
  SELECT AirportID, arg_min(code, FileMonth) AS IATA, arg_min(city, FileMonth) AS CityName
  FROM (SELECT FileMonth, AirportID, max(code COLLATE "C") AS code, max(city COLLATE "C") AS city
        FROM airport_roles WHERE AirportID IS NOT NULL GROUP BY ALL)
  GROUP BY AirportID
)

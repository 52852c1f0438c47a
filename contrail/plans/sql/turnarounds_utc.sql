-- with: _loaded_fact
-- Turnarounds on a UTC clock: 2400 read as midnight, local times shifted by each airport's offset and daylight time.
, legs AS (
  SELECT FlightKey, FlightDate, OriginAirportID, DestAirportID, CRSElapsedTime, RawCRSDepTime AS raw_dep, TailNumber, SchedDepTime
  FROM loaded_fact WHERE Cancelled = false AND TailNumber IS NOT NULL
), n AS (
  SELECT *, lead(OriginAirportID) OVER w AS NextOrigin, lead(FlightDate) OVER w AS NextDate, lead(raw_dep) OVER w AS next_raw
  FROM legs WINDOW w AS (PARTITION BY TailNumber ORDER BY FlightDate, SchedDepTime NULLS FIRST, FlightKey)
), p AS (
  SELECT n.*, oo.UtcOffsetMinutes AS o_off, oo.ObservesDst AS o_dst, dd.UtcOffsetMinutes AS d_off, dd.ObservesDst AS d_dst,
         CASE WHEN raw_dep = '2400' THEN 0 WHEN regexp_full_match(raw_dep, '([01][0-9]|2[0-3])[0-5][0-9]')
              THEN CAST(substr(raw_dep, 1, 2) AS INTEGER) * 60 + CAST(substr(raw_dep, 3, 2) AS INTEGER) END AS dep_min,
         CASE WHEN next_raw = '2400' THEN 0 WHEN regexp_full_match(next_raw, '([01][0-9]|2[0-3])[0-5][0-9]')
              THEN CAST(substr(next_raw, 1, 2) AS INTEGER) * 60 + CAST(substr(next_raw, 3, 2) AS INTEGER) END AS next_min
  FROM n LEFT JOIN airport_offsets oo ON oo.AirportID = n.OriginAirportID LEFT JOIN airport_offsets dd ON dd.AirportID = n.DestAirportID
  WHERE NextOrigin = DestAirportID
), dst AS (
  SELECT *,
    CASE WHEN year(FlightDate) >= 2007
         THEN FlightDate >= make_date(year(FlightDate), 3, 1) + ((7 - CAST(dayofweek(make_date(year(FlightDate), 3, 1)) AS INTEGER)) % 7) + 7
          AND FlightDate < make_date(year(FlightDate), 11, 1) + ((7 - CAST(dayofweek(make_date(year(FlightDate), 11, 1)) AS INTEGER)) % 7)
         ELSE FlightDate >= make_date(year(FlightDate), 4, 1) + ((7 - CAST(dayofweek(make_date(year(FlightDate), 4, 1)) AS INTEGER)) % 7)
          AND FlightDate < make_date(year(FlightDate), 10, 31) - CAST(CAST(dayofweek(make_date(year(FlightDate), 10, 31)) AS INTEGER) AS INTEGER) END AS dep_summer,
    CASE WHEN year(NextDate) >= 2007
         THEN NextDate >= make_date(year(NextDate), 3, 1) + ((7 - CAST(dayofweek(make_date(year(NextDate), 3, 1)) AS INTEGER)) % 7) + 7
          AND NextDate < make_date(year(NextDate), 11, 1) + ((7 - CAST(dayofweek(make_date(year(NextDate), 11, 1)) AS INTEGER)) % 7)
         ELSE NextDate >= make_date(year(NextDate), 4, 1) + ((7 - CAST(dayofweek(make_date(year(NextDate), 4, 1)) AS INTEGER)) % 7)
          AND NextDate < make_date(year(NextDate), 10, 31) - CAST(CAST(dayofweek(make_date(year(NextDate), 10, 31)) AS INTEGER) AS INTEGER) END AS next_summer
  FROM p
), u AS (
  SELECT FlightKey,
         CAST(FlightDate AS TIMESTAMP) + to_minutes(dep_min - o_off - CASE WHEN o_dst AND dep_summer THEN 60 ELSE 0 END) AS DepUtc,
         CAST(NextDate AS TIMESTAMP) + to_minutes(next_min - d_off - CASE WHEN d_dst AND next_summer THEN 60 ELSE 0 END) AS NextDepUtc,
         CRSElapsedTime
  FROM dst
)
SELECT FlightKey, DepUtc, DepUtc + to_minutes(CRSElapsedTime) AS ArrUtc, NextDepUtc,
       CAST(date_diff('minute', DepUtc + to_minutes(CRSElapsedTime), NextDepUtc) AS INTEGER) AS TurnMinutes
FROM u

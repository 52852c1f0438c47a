-- Rows and exact distinct tuples of candidate flight keys over the rows the fact keeps.
WITH k AS (
  SELECT * FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year'
    AND regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FlightDate AS DATE) IS NOT NULL
), c AS (
SELECT 'natural5' AS Candidate, count(*) AS "Rows", count(DISTINCT {'FlightDate': FlightDate, 'DOT_ID_Reporting_Airline': DOT_ID_Reporting_Airline, 'Flight_Number_Reporting_Airline': Flight_Number_Reporting_Airline, 'OriginAirportID': OriginAirportID, 'CRSDepTime': CRSDepTime}) AS DistinctValues FROM k
UNION ALL SELECT 'natural4' AS Candidate, count(*) AS "Rows", count(DISTINCT {'FlightDate': FlightDate, 'DOT_ID_Reporting_Airline': DOT_ID_Reporting_Airline, 'Flight_Number_Reporting_Airline': Flight_Number_Reporting_Airline, 'OriginAirportID': OriginAirportID}) AS DistinctValues FROM k
UNION ALL SELECT 'tail_time' AS Candidate, count(*) AS "Rows", count(DISTINCT {'FlightDate': FlightDate, 'Tail_Number': Tail_Number, 'CRSDepTime': CRSDepTime}) AS DistinctValues FROM k
UNION ALL SELECT 'route_flight' AS Candidate, count(*) AS "Rows", count(DISTINCT {'FlightDate': FlightDate, 'DOT_ID_Reporting_Airline': DOT_ID_Reporting_Airline, 'Flight_Number_Reporting_Airline': Flight_Number_Reporting_Airline, 'OriginAirportID': OriginAirportID, 'DestAirportID': DestAirportID}) AS DistinctValues FROM k
UNION ALL SELECT 'whole_row' AS Candidate, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM k)) FROM k
)
SELECT Candidate, "Rows", DistinctValues, "Rows" - DistinctValues AS Duplicated, "Rows" = DistinctValues AS IsUnique FROM c

-- with: _typed_rows
-- Least and greatest value of each typed fact column, rendered as text, with NULL counts.
SELECT 'FlightDate' AS ColumnName, strftime(min(FlightDate), '%Y-%m-%d') AS MinValue, strftime(max(FlightDate), '%Y-%m-%d') AS MaxValue, count(*) FILTER (WHERE FlightDate IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'CarrierID' AS ColumnName, CAST(min(CarrierID) AS VARCHAR) AS MinValue, CAST(max(CarrierID) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE CarrierID IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'OriginAirportID' AS ColumnName, CAST(min(OriginAirportID) AS VARCHAR) AS MinValue, CAST(max(OriginAirportID) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE OriginAirportID IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'DestAirportID' AS ColumnName, CAST(min(DestAirportID) AS VARCHAR) AS MinValue, CAST(max(DestAirportID) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE DestAirportID IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'FlightNumber' AS ColumnName, CAST(min(FlightNumber) AS VARCHAR) AS MinValue, CAST(max(FlightNumber) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE FlightNumber IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'SchedDepTime' AS ColumnName, CAST(min(SchedDepTime) AS VARCHAR) AS MinValue, CAST(max(SchedDepTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE SchedDepTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'SchedArrTime' AS ColumnName, CAST(min(SchedArrTime) AS VARCHAR) AS MinValue, CAST(max(SchedArrTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE SchedArrTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'WheelsOffTime' AS ColumnName, CAST(min(WheelsOffTime) AS VARCHAR) AS MinValue, CAST(max(WheelsOffTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE WheelsOffTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'WheelsOnTime' AS ColumnName, CAST(min(WheelsOnTime) AS VARCHAR) AS MinValue, CAST(max(WheelsOnTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE WheelsOnTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'DepDelay' AS ColumnName, CAST(min(DepDelay) AS VARCHAR) AS MinValue, CAST(max(DepDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE DepDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'ArrDelay' AS ColumnName, CAST(min(ArrDelay) AS VARCHAR) AS MinValue, CAST(max(ArrDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE ArrDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'TaxiOut' AS ColumnName, CAST(min(TaxiOut) AS VARCHAR) AS MinValue, CAST(max(TaxiOut) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE TaxiOut IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'TaxiIn' AS ColumnName, CAST(min(TaxiIn) AS VARCHAR) AS MinValue, CAST(max(TaxiIn) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE TaxiIn IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'AirTime' AS ColumnName, CAST(min(AirTime) AS VARCHAR) AS MinValue, CAST(max(AirTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE AirTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'CRSElapsedTime' AS ColumnName, CAST(min(CRSElapsedTime) AS VARCHAR) AS MinValue, CAST(max(CRSElapsedTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE CRSElapsedTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'ActualElapsedTime' AS ColumnName, CAST(min(ActualElapsedTime) AS VARCHAR) AS MinValue, CAST(max(ActualElapsedTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE ActualElapsedTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'Distance' AS ColumnName, CAST(min(Distance) AS VARCHAR) AS MinValue, CAST(max(Distance) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE Distance IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'CarrierDelay' AS ColumnName, CAST(min(CarrierDelay) AS VARCHAR) AS MinValue, CAST(max(CarrierDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE CarrierDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'WeatherDelay' AS ColumnName, CAST(min(WeatherDelay) AS VARCHAR) AS MinValue, CAST(max(WeatherDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE WeatherDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'NASDelay' AS ColumnName, CAST(min(NASDelay) AS VARCHAR) AS MinValue, CAST(max(NASDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE NASDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'SecurityDelay' AS ColumnName, CAST(min(SecurityDelay) AS VARCHAR) AS MinValue, CAST(max(SecurityDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE SecurityDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'LateAircraftDelay' AS ColumnName, CAST(min(LateAircraftDelay) AS VARCHAR) AS MinValue, CAST(max(LateAircraftDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE LateAircraftDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'DivArrDelay' AS ColumnName, CAST(min(DivArrDelay) AS VARCHAR) AS MinValue, CAST(max(DivArrDelay) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE DivArrDelay IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'DivAirportLandings' AS ColumnName, CAST(min(DivAirportLandings) AS VARCHAR) AS MinValue, CAST(max(DivAirportLandings) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE DivAirportLandings IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'DivActualElapsedTime' AS ColumnName, CAST(min(DivActualElapsedTime) AS VARCHAR) AS MinValue, CAST(max(DivActualElapsedTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE DivActualElapsedTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'DivDistance' AS ColumnName, CAST(min(DivDistance) AS VARCHAR) AS MinValue, CAST(max(DivDistance) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE DivDistance IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'TotalAddGTime' AS ColumnName, CAST(min(TotalAddGTime) AS VARCHAR) AS MinValue, CAST(max(TotalAddGTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE TotalAddGTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'LongestAddGTime' AS ColumnName, CAST(min(LongestAddGTime) AS VARCHAR) AS MinValue, CAST(max(LongestAddGTime) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE LongestAddGTime IS NULL) AS NullRows FROM typed_all
UNION ALL SELECT 'FlightMonth' AS ColumnName, CAST(min(FlightMonth) AS VARCHAR) AS MinValue, CAST(max(FlightMonth) AS VARCHAR) AS MaxValue, count(*) FILTER (WHERE FlightMonth IS NULL) AS NullRows FROM typed_all

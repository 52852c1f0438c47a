-- Per raw measure: readable decimals, those with a fractional part, and the least such text.
WITH d AS (SELECT * FROM ontime_rows WHERE "Year" IS NOT NULL AND "Year" <> 'Year')
SELECT 'DepDelay' AS ColumnName, count(TRY_CAST(trim(DepDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(DepDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DepDelay) AS DECIMAL(9,2)))) AS Fractional, min(DepDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(DepDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DepDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'ArrDelay' AS ColumnName, count(TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2)))) AS Fractional, min(ArrDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(ArrDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'TaxiOut' AS ColumnName, count(TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2)))) AS Fractional, min(TaxiOut COLLATE "C") FILTER (WHERE TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(TaxiOut) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'TaxiIn' AS ColumnName, count(TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2)))) AS Fractional, min(TaxiIn COLLATE "C") FILTER (WHERE TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(TaxiIn) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'AirTime' AS ColumnName, count(TRY_CAST(trim(AirTime) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(AirTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(AirTime) AS DECIMAL(9,2)))) AS Fractional, min(AirTime COLLATE "C") FILTER (WHERE TRY_CAST(trim(AirTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(AirTime) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'CRSElapsedTime' AS ColumnName, count(TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2)))) AS Fractional, min(CRSElapsedTime COLLATE "C") FILTER (WHERE TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(CRSElapsedTime) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'ActualElapsedTime' AS ColumnName, count(TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2)))) AS Fractional, min(ActualElapsedTime COLLATE "C") FILTER (WHERE TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(ActualElapsedTime) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'Distance' AS ColumnName, count(TRY_CAST(trim(Distance) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(Distance) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(Distance) AS DECIMAL(9,2)))) AS Fractional, min(Distance COLLATE "C") FILTER (WHERE TRY_CAST(trim(Distance) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(Distance) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'CarrierDelay' AS ColumnName, count(TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2)))) AS Fractional, min(CarrierDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(CarrierDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'WeatherDelay' AS ColumnName, count(TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2)))) AS Fractional, min(WeatherDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(WeatherDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'NASDelay' AS ColumnName, count(TRY_CAST(trim(NASDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(NASDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(NASDelay) AS DECIMAL(9,2)))) AS Fractional, min(NASDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(NASDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(NASDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'SecurityDelay' AS ColumnName, count(TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2)))) AS Fractional, min(SecurityDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(SecurityDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'LateAircraftDelay' AS ColumnName, count(TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2)))) AS Fractional, min(LateAircraftDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(LateAircraftDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'DivArrDelay' AS ColumnName, count(TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2)))) AS Fractional, min(DivArrDelay COLLATE "C") FILTER (WHERE TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DivArrDelay) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'DivActualElapsedTime' AS ColumnName, count(TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2)))) AS Fractional, min(DivActualElapsedTime COLLATE "C") FILTER (WHERE TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DivActualElapsedTime) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'DivDistance' AS ColumnName, count(TRY_CAST(trim(DivDistance) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(DivDistance) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DivDistance) AS DECIMAL(9,2)))) AS Fractional, min(DivDistance COLLATE "C") FILTER (WHERE TRY_CAST(trim(DivDistance) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(DivDistance) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'TotalAddGTime' AS ColumnName, count(TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2)))) AS Fractional, min(TotalAddGTime COLLATE "C") FILTER (WHERE TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(TotalAddGTime) AS DECIMAL(9,2)))) AS Example FROM d
UNION ALL SELECT 'LongestAddGTime' AS ColumnName, count(TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2))) AS Readable, count(*) FILTER (WHERE TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2)))) AS Fractional, min(LongestAddGTime COLLATE "C") FILTER (WHERE TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2)) <> floor(TRY_CAST(trim(LongestAddGTime) AS DECIMAL(9,2)))) AS Example FROM d

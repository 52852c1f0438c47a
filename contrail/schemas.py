"""Column layouts of the raw files and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 109 source columns of a monthly on-time file, in file order (positions 0-68);
# positions 69-108 repeat the eight diversion fields for diversions 1 to 5.
_LEADING_COLUMNS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "DOT_ID_Reporting_Airline", "IATA_CODE_Reporting_Airline",
    "Tail_Number", "Flight_Number_Reporting_Airline",
    "OriginAirportID", "OriginAirportSeqID", "OriginCityMarketID", "Origin",
    "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName", "OriginWac",
    "DestAirportID", "DestAirportSeqID", "DestCityMarketID", "Dest",
    "DestCityName", "DestState", "DestStateFips", "DestStateName", "DestWac",
    "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15",
    "DepartureDelayGroups", "DepTimeBlk",
    "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn",
    "CRSArrTime", "ArrTime", "ArrDelay", "ArrDelayMinutes", "ArrDel15",
    "ArrivalDelayGroups", "ArrTimeBlk",
    "Cancelled", "CancellationCode", "Diverted",
    "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Flights", "Distance", "DistanceGroup",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "FirstDepTime", "TotalAddGTime", "LongestAddGTime",
    "DivAirportLandings", "DivReachedDest", "DivActualElapsedTime", "DivArrDelay", "DivDistance",
]
# Per-diversion fields, repeated for n = 1..5 as Div<n><field>.
_DIVERSION_FIELDS = [
    "Airport", "AirportID", "AirportSeqID", "WheelsOn",
    "TotalGTime", "LongestGTime", "WheelsOff", "TailNum",
]

SOURCE_COLUMNS: list[str] = _LEADING_COLUMNS + [
    f"Div{n}{field}" for n in range(1, 6) for field in _DIVERSION_FIELDS
]
assert len(SOURCE_COLUMNS) == 109

# Staged rows carry the file they were read from.
STAGED_COLUMNS: list[str] = SOURCE_COLUMNS + ["SourceFile"]

# The per-role column groups of an airport, by suffix after "Origin"/"Dest".
AIRPORT_ROLE_FIELDS = [
    "AirportID", "AirportSeqID", "CityMarketID", "", "CityName",
    "State", "StateFips", "StateName", "Wac",
]

# Raw hhmm clock columns turned into minutes after midnight: fact column -> raw column.
CLOCK_COLUMNS = {
    "SchedDepTime": "CRSDepTime",
    "SchedArrTime": "CRSArrTime",
    "WheelsOffTime": "WheelsOff",
    "WheelsOnTime": "WheelsOn",
}

# Minute and mile measures narrowed to smallint (fact column = raw column).
MINUTE_COLUMNS = [
    "DepDelay", "ArrDelay", "TaxiOut", "TaxiIn", "AirTime", "CRSElapsedTime",
    "ActualElapsedTime", "Distance",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "DivArrDelay", "DivActualElapsedTime", "DivDistance", "TotalAddGTime", "LongestAddGTime",
]
COUNT_COLUMNS = ["DivAirportLandings"]
FLAG_COLUMNS = ["Cancelled", "Diverted", "DivReachedDest"]

# The five recorded delay causes: label -> fact column.
CAUSES = {
    "Carrier": "CarrierDelay",
    "Weather": "WeatherDelay",
    "NAS": "NASDelay",
    "Security": "SecurityDelay",
    "LateAircraft": "LateAircraftDelay",
}

FACT_SCHEMA = T.StructType([
    T.StructField("FlightKey", T.LongType()),
    T.StructField("FlightDate", T.DateType()),
    T.StructField("CarrierID", T.IntegerType()),
    T.StructField("OriginAirportID", T.IntegerType()),
    T.StructField("DestAirportID", T.IntegerType()),
    T.StructField("TailNumber", T.StringType()),
    T.StructField("FlightNumber", T.IntegerType()),
    T.StructField("SchedDepTime", T.IntegerType()),
    T.StructField("SchedArrTime", T.IntegerType()),
    T.StructField("WheelsOffTime", T.IntegerType()),
    T.StructField("WheelsOnTime", T.IntegerType()),
    T.StructField("DepDelay", T.ShortType()),
    T.StructField("ArrDelay", T.ShortType()),
    T.StructField("TaxiOut", T.ShortType()),
    T.StructField("TaxiIn", T.ShortType()),
    T.StructField("AirTime", T.ShortType()),
    T.StructField("CRSElapsedTime", T.ShortType()),
    T.StructField("ActualElapsedTime", T.ShortType()),
    T.StructField("Distance", T.ShortType()),
    T.StructField("CarrierDelay", T.ShortType()),
    T.StructField("WeatherDelay", T.ShortType()),
    T.StructField("NASDelay", T.ShortType()),
    T.StructField("SecurityDelay", T.ShortType()),
    T.StructField("LateAircraftDelay", T.ShortType()),
    T.StructField("Cancelled", T.BooleanType()),
    T.StructField("Diverted", T.BooleanType()),
    T.StructField("DivArrDelay", T.ShortType()),
    T.StructField("DivAirportLandings", T.ShortType()),
    T.StructField("DivReachedDest", T.BooleanType()),
    T.StructField("DivActualElapsedTime", T.ShortType()),
    T.StructField("DivDistance", T.ShortType()),
    T.StructField("TotalAddGTime", T.ShortType()),
    T.StructField("LongestAddGTime", T.ShortType()),
    T.StructField("FlightMonth", T.IntegerType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("FlightDate", T.DateType()),
    T.StructField("Yr", T.ShortType()),
    T.StructField("Qtr", T.ShortType()),
    T.StructField("WeekOfYear", T.ShortType()),
    T.StructField("Mnth", T.ShortType()),
    T.StructField("Dt", T.ShortType()),
    T.StructField("DayName", T.StringType()),
    T.StructField("MonthName", T.StringType()),
    T.StructField("IsWeekend", T.BooleanType()),
    T.StructField("IsHoliday", T.BooleanType()),
])

DIM_CARRIER_SCHEMA = T.StructType([
    T.StructField("CarrierID", T.IntegerType()),
    T.StructField("IATA", T.StringType()),
    T.StructField("AirlineName", T.StringType()),
    T.StructField("MergedInto", T.StringType()),
    T.StructField("ActiveThrough", T.DateType()),
    T.StructField("TailNumbers", T.StringType()),
    T.StructField("TotalAirframes", T.IntegerType()),
    T.StructField("IsInferred", T.BooleanType()),
])

DIM_AIRPORT_SCHEMA = T.StructType([
    T.StructField("AirportID", T.IntegerType()),
    T.StructField("AirportSeqID", T.IntegerType()),
    T.StructField("CityMarketID", T.IntegerType()),
    T.StructField("IATA", T.StringType()),
    T.StructField("CityName", T.StringType()),
    T.StructField("WAC", T.ShortType()),
    T.StructField("StateFips", T.ShortType()),
    T.StructField("State", T.StringType()),
    T.StructField("StateName", T.StringType()),
])

DIM_AIRFRAME_SCHEMA = T.StructType([
    T.StructField("TailNumber", T.StringType()),
    T.StructField("FirstFlightDate", T.DateType()),
    T.StructField("LastFlightDate", T.DateType()),
    T.StructField("TotalFlights", T.IntegerType()),
    T.StructField("TotalBlockMinutes", T.LongType()),
    T.StructField("TotalDistance", T.LongType()),
    T.StructField("AvgBlockMinutesPerCycle", T.DecimalType(10, 2)),
    T.StructField("MaxContinuousHops", T.IntegerType()),
    T.StructField("AvgContinuousHops", T.DecimalType(10, 2)),
])

BAD_ROWS_SCHEMA = T.StructType([
    T.StructField("QuarantineID", T.LongType()),
    T.StructField("FlightKey", T.LongType()),
    T.StructField("SourceTable", T.StringType()),
    T.StructField("FailedRule", T.StringType()),
    T.StructField("RowData", T.StringType()),
    T.StructField("QuarantinedAt", T.TimestampType()),
])


def all_text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable strings, for reading raw files by position."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def role_column(role: str, field: str) -> str:
    """Raw column of an airport field for a role: ("Origin", "CityName") -> OriginCityName."""
    return f"{role}{field}"

"""Dimension builders: calendar, airports, carriers, airframes and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from contrail.functions import as_int, hash_key, is_data_row, real_date, warehouse_tail
from contrail.schemas import DIM_AIRFRAME_SCHEMA, DIM_CARRIER_SCHEMA


class LoadError(Exception):
    """A load step refused its batch; ``code`` carries the error number, if any, and ``outcome`` its summary row."""

    def __init__(self, message: str, code: int | None = None, outcome: Row | None = None):
        super().__init__(message if code is None else f"{code}: {message}")
        self.code, self.outcome = code, outcome


# ---------------------------------------------------------------- role stacking


def stack_roles(
    df: DataFrame,
    fields: list[str],
    roles: tuple[str, ...] = ("Origin", "Dest"),
    keep: list[str] | None = None,
    role_name: str | None = None,
) -> DataFrame:
    """``UNION ALL`` of the per-role column groups, in a single scan.

    ``fields`` are suffixes after the role prefix (``""`` is the airport code,
    named ``Code``).  Each input row becomes one row per role via ``inline`` of
    an array of structs, so the source is read once, not once per role.
    """
    keep = keep or []
    structs = []
    for role in roles:
        parts = [F.col(f"{role}{f}").alias(f or "Code") for f in fields]
        parts += [F.col(k) for k in keep]
        if role_name:
            parts.append(F.lit(role).alias(role_name))
        structs.append(F.struct(*parts))
    return df.select(F.inline(F.array(*structs)))


def union_roles(df: DataFrame, fields: list[str], roles: tuple[str, ...] = ("Origin", "Dest")) -> DataFrame:
    """``UNION`` of the role groups: duplicates removed."""
    return stack_roles(df, fields, roles).distinct()


def new_members(df: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``dim`` (``NOT EXISTS``)."""
    return df.join(dim.select(*keys), keys, "left_anti")


def first_seen(df: DataFrame, key: str, order: str, attrs: list[str]) -> DataFrame:
    """Per key, the attributes of the row with the least ``order``.

    A ``min`` over a struct led by the order column: it aggregates partially on
    the map side, so a hot key never gathers in one task.
    """
    picked = df.groupBy(key).agg(F.min(F.struct(F.col(order), *[F.col(a) for a in attrs])).alias("_m"))
    return picked.select(key, *[F.col(f"_m.{a}").alias(a) for a in attrs])


# ---------------------------------------------------------------- calendar


def calendar_attributes(days: DataFrame, date_col: str = "FlightDate") -> DataFrame:
    """Calendar attributes of each day; ISO week beside the calendar year."""
    d = F.col(date_col)
    return days.select(
        d.alias("FlightDate"),
        F.year(d).cast("smallint").alias("Yr"),
        F.quarter(d).cast("smallint").alias("Qtr"),
        F.weekofyear(d).cast("smallint").alias("WeekOfYear"),
        F.month(d).cast("smallint").alias("Mnth"),
        F.dayofmonth(d).cast("smallint").alias("Dt"),
        F.date_format(d, "EEEE").alias("DayName"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.dayofweek(d).isin(1, 7).alias("IsWeekend"),
        F.lit(False).alias("IsHoliday"),
    )


def day_spine(spans: DataFrame, start: str = "MinDate", end: str = "MaxDate") -> DataFrame:
    """Every day of every ``[start, end]`` span, each day once."""
    days = spans.where(F.col(start).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 DAY"))).alias("FlightDate")
    )
    return days.distinct()


def date_span(batch: DataFrame) -> DataFrame:
    """One row: least and greatest real ``FlightDate`` of the batch's data rows."""
    d = real_date("FlightDate")
    return batch.where(is_data_row()).agg(F.min(d).alias("MinDate"), F.max(d).alias("MaxDate"))


def dim_date_build(batch: DataFrame) -> DataFrame:
    """Calendar dimension spanning the batch's valid dates; raises 50002 without one."""
    span = date_span(batch).first()
    if span["MinDate"] is None:
        raise LoadError("batch has no valid FlightDate", 50002)
    return calendar_attributes(day_spine(batch.sparkSession.createDataFrame([span], "MinDate date, MaxDate date")))


def holiday_calendar(dim_date: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``IsHoliday`` and ``HolidayName`` from the holiday list.

    The holiday list is bounded by the calendar (a few dozen days a year), so it
    is broadcast.
    """
    h = holidays.select(F.col("HolidayDate").alias("FlightDate"), "HolidayName")
    joined = dim_date.drop("IsHoliday").join(F.broadcast(h), "FlightDate", "left")
    cols = [c for c in dim_date.columns if c != "IsHoliday"]
    return joined.select(*cols, F.col("HolidayName").isNotNull().alias("IsHoliday"), "HolidayName")


def calendar_gaps(dim_date: DataFrame) -> DataFrame:
    """Maximal runs of missing days between the calendar's first and last day.

    Gaps are found between consecutive present days with ``lag``.  The window
    is ordered over the whole calendar, which holds one row per day: bounded by
    the number of days, not by the flights.
    """
    days = dim_date.select("FlightDate").distinct()
    w = Window.orderBy("FlightDate")
    prev = days.withColumn("_prev", F.lag("FlightDate").over(w))
    gaps = prev.where(F.datediff("FlightDate", "_prev") > 1)
    return gaps.select(
        F.date_add("_prev", 1).alias("GapStart"),
        F.date_sub("FlightDate", 1).alias("GapEnd"),
        (F.datediff("FlightDate", "_prev") - 1).cast("int").alias("Days"),
    )


# ---------------------------------------------------------------- airports

AIRPORT_TEXT_FIELDS = ["AirportID", "", "CityName", "StateFips", "StateName"]


def airport_candidates(batch: DataFrame, order: str | None = None) -> DataFrame:
    """Per airport id (and ``order`` value), the greatest code, city, FIPS and state name.

    Each ``MAX`` is independent and compares text, so a result can mix rows.
    """
    keep = [order] if order else []
    stacked = stack_roles(batch, AIRPORT_TEXT_FIELDS, keep=keep)
    stacked = stacked.withColumn("AirportID", as_int("AirportID")).where(F.col("AirportID").isNotNull())
    keys = ["AirportID"] + keep
    return stacked.groupBy(*keys).agg(
        F.max("Code").alias("IATA"),
        F.max("CityName").alias("CityName"),
        F.max("StateFips").alias("StateFipsText"),
        F.max("StateName").alias("StateName"),
    )


def airport_rows(candidates: DataFrame) -> DataFrame:
    """Airport candidates shaped as ``dim_airport`` rows."""
    return candidates.select(
        F.col("AirportID").cast("int"),
        F.lit(None).cast("int").alias("AirportSeqID"),
        F.lit(None).cast("int").alias("CityMarketID"),
        "IATA",
        "CityName",
        F.lit(None).cast("smallint").alias("WAC"),
        F.col("StateFipsText").try_cast("smallint").alias("StateFips"),
        F.lit(None).cast("string").alias("State"),
        "StateName",
    )


def dim_airport_first_seen(batches: DataFrame, order: str = "FileMonth") -> DataFrame:
    """Airport dimension after loading the batches in ``order``: first-seen attributes stay."""
    cand = airport_candidates(batches, order)
    picked = first_seen(cand, "AirportID", order, ["IATA", "CityName", "StateFipsText", "StateName"])
    return airport_rows(picked)


def dim_airport_versions(staged: DataFrame) -> DataFrame:
    """One row per distinct airport version record, city without its ``, ST`` suffix.

    Records with a code that is missing or doesn't fit its column are left out.
    """
    fields = ["AirportSeqID", "CityMarketID", "", "CityName", "Wac", "StateFips", "State", "StateName"]
    s = stack_roles(staged.where(is_data_row()), fields)
    city = F.col("CityName")
    rows = s.select(
        as_int("AirportSeqID").alias("AirportSeqID"),
        as_int("CityMarketID").alias("CityMarketID"),
        F.col("Code").alias("IATA"),
        F.when(F.length(city) >= 4, F.expr("left(CityName, length(CityName) - 4)")).alias("CityName"),
        as_int("Wac").try_cast("smallint").alias("WAC"),
        as_int("StateFips").try_cast("smallint").alias("StateFips"),
        F.col("State"),
        F.col("StateName"),
    )
    rows = rows.where(
        F.col("AirportSeqID").isNotNull()
        & F.col("CityMarketID").isNotNull()
        & F.col("WAC").isNotNull()
        & F.col("StateFips").isNotNull()
    )
    return rows.distinct()


def airport_history_scd2(staged: DataFrame) -> DataFrame:
    """Versioned airport rows with validity ranges (slowly changing, type 2).

    Per (airport, day) the greatest cleaned code, city and sequence id form the
    day's tuple; a version starts where the tuple changes.  The change test
    (``lag``) and the validity ranges (``lead``) run over one row per airport
    and day, so the windows hold days, not flights.
    """
    rows = staged.withColumn("_date", real_date("FlightDate")).where(F.col("_date").isNotNull())
    s = stack_roles(rows, ["AirportID", "", "CityName", "AirportSeqID"], keep=["_date"])
    city = F.trim("CityName")
    s = s.select(
        as_int("AirportID").alias("AirportID"),
        F.col("_date"),
        F.upper(F.trim("Code")).alias("IATA"),
        F.when(city != "", city).alias("CityName"),
        as_int("AirportSeqID").alias("AirportSeqID"),
    ).where(F.col("AirportID").isNotNull())
    daily = s.groupBy("AirportID", "_date").agg(
        F.max("IATA").alias("IATA"), F.max("CityName").alias("CityName"), F.max("AirportSeqID").alias("AirportSeqID")
    )
    w = Window.partitionBy("AirportID").orderBy("_date")
    tup = F.struct("IATA", "CityName", "AirportSeqID")
    daily = daily.withColumn("_prev", F.lag(tup).over(w))
    starts = daily.where(F.col("_prev").isNull() | ~tup.eqNullSafe(F.col("_prev")))
    v = Window.partitionBy("AirportID").orderBy("_date")
    starts = starts.withColumn("_next", F.lead("_date").over(v)).withColumn("VersionNo", F.row_number().over(v))
    return starts.select(
        "AirportID",
        F.col("VersionNo").cast("int"),
        "IATA",
        "CityName",
        "AirportSeqID",
        F.col("_date").alias("ValidFrom"),
        F.date_sub("_next", 1).alias("ValidTo"),
        F.col("_next").isNull().alias("IsCurrent"),
    )


def airport_version_fanout(staged: DataFrame) -> DataFrame:
    """Distinct dependents per key: sequence id -> airport ids, and airport id -> sequence ids."""
    s = stack_roles(staged.where(is_data_row()), ["AirportID", "AirportSeqID"])
    s = s.select(as_int("AirportID").alias("a"), as_int("AirportSeqID").alias("s")).where(
        F.col("a").isNotNull() & F.col("s").isNotNull()
    )
    seq = s.groupBy(F.col("s").alias("KeyValue")).agg(
        F.count_distinct("a").alias("Dependents"), F.count(F.lit(1)).alias("Rows")
    ).withColumn("Direction", F.lit("seq_to_id"))
    ids = s.groupBy(F.col("a").alias("KeyValue")).agg(
        F.count_distinct("s").alias("Dependents"), F.count(F.lit(1)).alias("Rows")
    ).withColumn("Direction", F.lit("id_to_seq"))
    cols = ["Direction", "KeyValue", "Dependents", "Rows"]
    return seq.select(*cols).unionByName(ids.select(*cols))


def airport_id_from_seq(staged: DataFrame) -> DataFrame:
    """Stable id derived from the first five digits of the sequence id, beside the given id."""
    s = stack_roles(staged.where(is_data_row()), ["AirportID", "AirportSeqID"])
    s = s.select(as_int("AirportSeqID").alias("AirportSeqID"), as_int("AirportID").alias("AirportID"))
    s = s.where(F.col("AirportSeqID").isNotNull()).distinct()
    derived = F.expr("left(cast(AirportSeqID as string), 5)").try_cast("int")
    return s.select(
        "AirportSeqID",
        "AirportID",
        derived.alias("DerivedID"),
        F.when(F.col("AirportID").isNotNull(), derived == F.col("AirportID")).alias("Matches"),
    )


def airport_city_lookup(dim_airport: DataFrame, pattern: str = "%port%") -> DataFrame:
    """Airports whose whole city name matches a ``LIKE`` pattern, ignoring case."""
    return dim_airport.where(F.col("CityName").ilike(pattern)).select("AirportID", "IATA", "CityName", "StateName")


# ---------------------------------------------------------------- carriers


def dim_carrier_seed(registry: DataFrame) -> DataFrame:
    """Carrier dimension rows from the carrier registry, merger history included."""
    return registry.select(
        F.col("CarrierID").cast("int"),
        F.col("Code").alias("IATA"),
        F.col("CarrierName").alias("AirlineName"),
        F.col("MergedInto"),
        F.col("ActiveThrough").cast("date"),
        F.lit(None).cast("string").alias("TailNumbers"),
        F.lit(None).cast("int").alias("TotalAirframes"),
        F.lit(False).alias("IsInferred"),
    )


def carrier_candidates(batch: DataFrame, order: str | None = None) -> DataFrame:
    """Per carrier id (and ``order`` value) of the batch, the greatest reported code."""
    keys = [as_int("DOT_ID_Reporting_Airline").alias("CarrierID")] + ([F.col(order)] if order else [])
    rows = batch.where(is_data_row()).select(*keys, F.col("Reporting_Airline"))
    rows = rows.where(F.col("CarrierID").isNotNull())
    return rows.groupBy("CarrierID", *([order] if order else [])).agg(F.max("Reporting_Airline").alias("IATA"))


def inferred_carrier_rows(candidates: DataFrame) -> DataFrame:
    """Placeholder carrier members, flagged for enrichment."""
    return candidates.select(
        F.col("CarrierID").cast("int"),
        F.col("IATA"),
        F.concat(F.lit("Unknown carrier "), F.col("CarrierID").cast("string")).alias("AirlineName"),
        F.lit(None).cast("string").alias("MergedInto"),
        F.lit(None).cast("date").alias("ActiveThrough"),
        F.lit(None).cast("string").alias("TailNumbers"),
        F.lit(None).cast("int").alias("TotalAirframes"),
        F.lit(True).alias("IsInferred"),
    )


def infer_carriers(batch: DataFrame, dim_carrier: DataFrame, order: str | None = None) -> DataFrame:
    """Carriers of the batch absent from the dimension, as inferred members.

    With ``order``, each carrier takes its code from the first batch it appears in.
    """
    cand = carrier_candidates(batch, order)
    if order:
        cand = first_seen(cand, "CarrierID", order, ["IATA"])
    return inferred_carrier_rows(new_members(cand, dim_carrier, ["CarrierID"]))


def carrier_family(registry: DataFrame) -> DataFrame:
    """Map each registered carrier to the surviving airline its merger chain ends in.

    ``MergedInto`` names the next carrier by code: the one still active, or else one
    that has merged further.  Chains are followed to their end over the registry,
    a small reference table; a chain that leads back to itself is an error.
    """
    rows = registry.select("CarrierID", "Code", "MergedInto", "ActiveThrough").collect()
    by_code = {r["Code"]: r for r in rows if r["ActiveThrough"] is not None and r["MergedInto"] is not None}
    by_code |= {r["Code"]: r for r in rows if r["ActiveThrough"] is None}
    family = []
    for row in rows:
        seen, last = {row["CarrierID"]}, row
        while (following := by_code.get(last["MergedInto"])) is not None:
            if following["CarrierID"] in seen:
                raise ValueError(f"carrier {row['CarrierID']} merges into itself")
            seen.add(following["CarrierID"])
            last = following
        family.append((row["CarrierID"], last["CarrierID"]))
    return registry.sparkSession.createDataFrame(family, "CarrierID int, FamilyID int")


# ---------------------------------------------------------------- airframes


def empty_airframe_stats(tails: DataFrame) -> DataFrame:
    """Airframe rows with every statistic NULL."""
    cols = [F.col("TailNumber")]
    for f in DIM_AIRFRAME_SCHEMA.fields[1:]:
        cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return tails.select(*cols)


def airframe_tails(batch: DataFrame, order: str | None = None) -> DataFrame:
    """Distinct known warehouse tails of the batch, with their over-length flag."""
    keys = [F.col(order)] if order else []
    t = batch.where(is_data_row()).select(*keys, warehouse_tail("Tail_Number").alias("TailNumber"))
    return t.where(F.col("TailNumber").isNotNull()).distinct()


def dim_airframe_keys(batch: DataFrame) -> DataFrame:
    """Airframe rows for the batch's known tails; raises if one exceeds 10 characters."""
    tails = airframe_tails(batch)
    if not tails.where(F.length("TailNumber") > 10).isEmpty():
        raise LoadError("tail number longer than 10 characters")
    return empty_airframe_stats(tails)


def empty_carrier_dimension(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_CARRIER_SCHEMA)


# ---------------------------------------------------------------- routes


def route_dimension(fact: DataFrame) -> DataFrame:
    """Directed origin-destination pairs with a deterministic 64-bit route key."""
    routes = fact.groupBy("OriginAirportID", "DestAirportID").agg(
        F.count(F.lit(1)).alias("Flights"),
        F.max("Distance").alias("Distance"),
        F.min("FlightDate").alias("FirstFlightDate"),
        F.max("FlightDate").alias("LastFlightDate"),
    )
    routes = routes.withColumn("_text", F.concat_ws("|", F.col("OriginAirportID").cast("string"), F.col("DestAirportID").cast("string")))
    return routes.select(
        hash_key("_text").alias("RouteKey"),
        "OriginAirportID",
        "DestAirportID",
        "Flights",
        "Distance",
        "FirstFlightDate",
        "LastFlightDate",
    )

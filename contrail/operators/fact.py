"""Typing staged rows into the flight fact, and the per-value conversion tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import (
    as_count,
    as_flag,
    as_int,
    as_minutes,
    clock_minutes,
    clock_text,
    flight_key,
    flight_key_text,
    is_data_row,
    real_date,
    warehouse_tail,
    yyyymm,
)
from contrail.schemas import (
    CLOCK_COLUMNS,
    COUNT_COLUMNS,
    FACT_COLUMNS,
    FLAG_COLUMNS,
    MINUTE_COLUMNS,
)


def month_bounds(year: int, month: int) -> tuple[F.Column, F.Column]:
    """``[first of month, first of next month)`` as date literals."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return start, F.add_months(start, 1)


def typed_columns(date_col: str = "_date") -> list[F.Column]:
    """The fact projection over raw columns, given the parsed date column."""
    cols = [
        flight_key(date_col).alias("FlightKey"),
        F.col(date_col).alias("FlightDate"),
        as_int("DOT_ID_Reporting_Airline").alias("CarrierID"),
        as_int("OriginAirportID").alias("OriginAirportID"),
        as_int("DestAirportID").alias("DestAirportID"),
        warehouse_tail("Tail_Number").alias("TailNumber"),
        as_int("Flight_Number_Reporting_Airline").alias("FlightNumber"),
    ]
    cols += [clock_minutes(raw).alias(name) for name, raw in CLOCK_COLUMNS.items()]
    typed = {c: as_minutes(c) for c in MINUTE_COLUMNS}
    typed.update({c: as_count(c) for c in COUNT_COLUMNS})
    typed.update({c: as_flag(c) for c in FLAG_COLUMNS})
    for name in FACT_COLUMNS:
        if name in typed:
            cols.append(typed[name].alias(name))
    cols.append(yyyymm(date_col).alias("FlightMonth"))
    return cols


def fact_flight_build(
    staged: DataFrame,
    year: int | None = None,
    month: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Type staged rows into the 33-column fact plus ``FlightMonth``.

    Keeps data rows whose ``FlightDate`` is a real ``yyyy-MM-dd`` date, within the
    month when one is given.  One output row per input row: repeats stay, so the
    key checks can see them.  ``keep`` lists raw columns carried alongside.
    """
    keep = keep or []
    rows = staged.where(is_data_row()).withColumn("_date", real_date("FlightDate"))
    rows = rows.where(F.col("_date").isNotNull())
    if year is not None and month is not None:
        start, end = month_bounds(year, month)
        rows = rows.where((F.col("_date") >= start) & (F.col("_date") < end))
    typed = typed_columns()
    ordered = [c for c in typed] + [F.col(k) for k in keep if k not in FACT_COLUMNS]
    return rows.select(*ordered)


def flight_keys(staged: DataFrame) -> DataFrame:
    """Key text and 64-bit key of every dated data row."""
    rows = staged.where(is_data_row()).withColumn("_date", real_date("FlightDate"))
    rows = rows.where(F.col("_date").isNotNull())
    text = flight_key_text("_date")
    return rows.select(
        F.col("_date").alias("FlightDate"),
        F.col("CRSDepTime"),
        text.alias("KeyText"),
        flight_key("_date").alias("FlightKey"),
    )


def distinct_values(df: DataFrame, columns: list[str], name: str = "RawText") -> DataFrame:
    """Distinct non-NULL texts found in any of ``columns``, in one scan.

    The columns are unpivoted with ``explode`` of an array, so each row is read once;
    ``distinct`` aggregates map-side before the shuffle.
    """
    values = F.explode(F.array(*[F.col(c) for c in columns])).alias(name)
    return df.select(values).where(F.col(name).isNotNull()).distinct()


def clock_times(staged: DataFrame) -> DataFrame:
    """Each distinct raw clock text with its minutes and ``HH:mm:ss`` rendering."""
    cols = ["CRSDepTime", "DepTime", "WheelsOff", "WheelsOn", "CRSArrTime", "ArrTime"]
    texts = distinct_values(staged, cols)
    with_minutes = texts.select("RawText", clock_minutes("RawText").alias("Minutes"))
    return with_minutes.select("RawText", "Minutes", clock_text("Minutes").alias("Clock"))


def measure_casting(staged: DataFrame) -> DataFrame:
    """Each distinct raw measure or flag text with its three lenient conversions."""
    cols = MINUTE_COLUMNS + FLAG_COLUMNS + COUNT_COLUMNS
    texts = distinct_values(staged, cols)
    return texts.select(
        "RawText",
        as_minutes("RawText").alias("AsMinutes"),
        as_count("RawText").alias("AsCount"),
        as_flag("RawText").alias("AsFlag"),
    )


def tail_sentinels(staged: DataFrame) -> DataFrame:
    """Each distinct raw tail with its warehouse tail, over-length flag and row count."""
    counts = (
        staged.where(F.col("Tail_Number").isNotNull())
        .groupBy(F.col("Tail_Number").alias("RawTail"))
        .agg(F.count(F.lit(1)).alias("Flights"))
    )
    tail = warehouse_tail("RawTail")
    return counts.select(
        "RawTail",
        tail.alias("TailNumber"),
        F.when(tail.isNotNull(), F.length(tail) > 10).alias("OverLong"),
        "Flights",
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def filter_period(df: DataFrame, date_col: str, year: int, month: int) -> DataFrame:
    """Rows whose date lies in ``[first of month, first of next month)``; NULL dates fall out."""
    start, end = month_bounds(year, month)
    return df.where((F.col(date_col) >= start) & (F.col(date_col) < end))

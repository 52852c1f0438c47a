"""The warehouse as a function of the staged rows, computed in one declarative pass.

Loading months one at a time in calendar order has a simple outcome per month:

* ``error`` 50002 when the batch has no real date (nothing is added anywhere);
* ``error`` when a tail is longer than 10 characters (calendar, airport and carrier
  rows are added, airframes are not);
* ``error`` 50001 when no row falls in the month (all dimensions are added);
* ``skipped`` when the stored fact already holds the month and the load is not forced;
* ``rejected`` when a flight key repeats or a required reference is missing;
* ``loaded`` otherwise.

Because a month's fact rows only ever come from that month's own files, these
outcomes do not depend on each other, so every month is decided at once with
one aggregation over the staged rows.  Dimensions keep first-seen attributes,
which is a ``min`` over ``(month, attributes)`` per key.  The same functions
back the physical loader in :mod:`contrail.plans.load`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import flight_key, is_data_row, month_of_file, real_date, warehouse_tail, yyyymm
from contrail.functions.columns import as_int_sql
from contrail.operators.dimensions import (
    airframe_tails,
    calendar_attributes,
    carrier_candidates,
    day_spine,
    dim_airport_first_seen,
    dim_carrier_seed,
    empty_airframe_stats,
    first_seen,
    inferred_carrier_rows,
    new_members,
)
from contrail.operators.fact import fact_flight_build
from contrail.operators.stats import airframe_stats, carrier_fleet, update_from

OUTCOME_COLUMNS = [
    "FileMonth", "BatchRows", "DatedRows", "MinDate", "MaxDate", "InMonthRows",
    "OverlongTails", "DuplicateKeys", "MissingRequired", "AlreadyLoaded",
    "DimensionsRan", "AirframesRan", "ErrorCode", "Outcome",
]


def with_file_month(staged: DataFrame) -> DataFrame:
    """Staged rows of monthly files, tagged with the file's ``yyyyMM``."""
    return staged.withColumn("FileMonth", month_of_file("SourceFile")).where(F.col("FileMonth").isNotNull())


def month_fact_rows(batches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fact rows of each batch that fall in the batch's own month (late rows drop out)."""
    fact = fact_flight_build(batches, keep=["FileMonth", *(keep or [])])
    return fact.where(F.col("FlightMonth") == F.col("FileMonth"))


def month_outcomes(
    batches: DataFrame,
    loaded_months: DataFrame | None = None,
    force: bool = False,
    month_rows: DataFrame | None = None,
) -> DataFrame:
    """Outcome of loading each month of ``batches`` (rows tagged with ``FileMonth``).

    A first aggregation per (month, flight key) counts key repeats, a second rolls
    them up per month beside the batch measures.  ``loaded_months`` (column
    ``FlightMonth``) lists months the stored fact holds.  ``month_rows``, the
    typed in-month rows of :func:`month_fact_rows` if already at hand, saves
    typing and hashing the rows again.
    """
    data = is_data_row()
    d = real_date("FlightDate")
    rows = batches.select(
        "FileMonth",
        data.alias("_data"),
        F.when(data, d).alias("_date"),
        F.when(data, warehouse_tail("Tail_Number")).alias("_tail"),
    )
    if month_rows is not None:
        typed = month_rows.select(
            "FileMonth",
            "FlightKey",
            (F.col("CarrierID").isNull() | F.col("OriginAirportID").isNull() | F.col("DestAirportID").isNull()).alias("_missing"),
            (F.length("TailNumber") > 10).alias("_overlong"),
        )
    else:
        typed = _typed_keys(batches, data, d)
    return _outcomes(rows, typed, loaded_months, force)


def _typed_keys(batches: DataFrame, data, d) -> DataFrame:
    return (
        batches.where(data)
        .withColumn("_date", d)
        .where(F.col("_date").isNotNull() & (yyyymm("_date") == F.col("FileMonth")))
        .select(
            "FileMonth",
            flight_key("_date").alias("FlightKey"),
            F.expr(
                f"{as_int_sql('DOT_ID_Reporting_Airline')} IS NULL OR {as_int_sql('OriginAirportID')} IS NULL"
                f" OR {as_int_sql('DestAirportID')} IS NULL"
            ).alias("_missing"),
            (F.length(warehouse_tail("Tail_Number")) > 10).alias("_overlong"),
        )
    )


def _outcomes(rows: DataFrame, typed: DataFrame, loaded_months: DataFrame | None, force: bool) -> DataFrame:
    per_key = typed.groupBy("FileMonth", "FlightKey").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("_missing").alias("_missing"),
        F.count_if("_overlong").alias("_overlong"),
    )
    key_stats = per_key.groupBy("FileMonth").agg(
        F.sum("_n").alias("InMonthRows"),
        F.count_if(F.col("_n") > 1).alias("DuplicateKeys"),
        F.sum("_missing").alias("MissingRequired"),
        F.sum("_overlong").alias("_overlong_in_month"),
    )
    batch_stats = rows.groupBy("FileMonth").agg(
        F.count_if("_data").alias("BatchRows"),
        F.count("_date").alias("DatedRows"),
        F.min("_date").alias("MinDate"),
        F.max("_date").alias("MaxDate"),
        F.count_if(F.length("_tail") > 10).alias("OverlongTails"),
    )
    out = batch_stats.join(key_stats, "FileMonth", "left")
    if loaded_months is not None:
        lm = loaded_months.select(F.col("FlightMonth").alias("FileMonth")).distinct().withColumn("AlreadyLoaded", F.lit(True))
        out = out.join(lm, "FileMonth", "left")
    else:
        out = out.withColumn("AlreadyLoaded", F.lit(None).cast("boolean"))
    in_rows = F.coalesce(F.col("InMonthRows"), F.lit(0))
    dims_ran = F.col("DatedRows") > 0
    airframes_ran = dims_ran & (F.col("OverlongTails") == 0)
    already = F.coalesce(F.col("AlreadyLoaded"), F.lit(False))
    skipped = already & F.lit(not force)
    bad = (F.coalesce(F.col("DuplicateKeys"), F.lit(0)) > 0) | (F.coalesce(F.col("MissingRequired"), F.lit(0)) > 0) | (
        F.coalesce(F.col("_overlong_in_month"), F.lit(0)) > 0
    )
    code = F.when(~dims_ran, F.lit(50002)).when(airframes_ran & (in_rows == 0), F.lit(50001))
    outcome = (
        F.when(~airframes_ran, F.lit("error"))
        .when(in_rows == 0, F.lit("error"))
        .when(skipped, F.lit("skipped"))
        .when(bad, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return out.select(
        F.col("FileMonth").cast("int"),
        "BatchRows",
        "DatedRows",
        "MinDate",
        "MaxDate",
        in_rows.cast("long").alias("InMonthRows"),
        "OverlongTails",
        F.when(~skipped, F.coalesce(F.col("DuplicateKeys"), F.lit(0))).cast("long").alias("DuplicateKeys"),
        F.coalesce(F.col("MissingRequired"), F.lit(0)).cast("long").alias("MissingRequired"),
        already.alias("AlreadyLoaded"),
        dims_ran.alias("DimensionsRan"),
        airframes_ran.alias("AirframesRan"),
        code.cast("int").alias("ErrorCode"),
        outcome.alias("Outcome"),
    )


def months_where(outcomes: DataFrame, condition) -> DataFrame:
    """Month keys meeting a condition; one row per calendar month, so safe to broadcast."""
    return F.broadcast(outcomes.where(condition).select("FileMonth"))


def new_dates(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Calendar rows spanning each month batch whose calendar step ran."""
    spans = outcomes.where(F.col("DimensionsRan")).select("MinDate", "MaxDate")
    return calendar_attributes(day_spine(spans))


def new_airports(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Airport rows with the attributes of the first month each id appears in."""
    ran = batches.join(months_where(outcomes, F.col("DimensionsRan")), "FileMonth", "left_semi")
    return dim_airport_first_seen(ran.where(is_data_row()), "FileMonth")


def new_carriers(batches: DataFrame, outcomes: DataFrame, dim_carrier: DataFrame) -> DataFrame:
    """Inferred carriers: ids absent from the dimension, coded from their first month."""
    ran = batches.join(months_where(outcomes, F.col("DimensionsRan")), "FileMonth", "left_semi")
    cand = first_seen(carrier_candidates(ran, "FileMonth"), "CarrierID", "FileMonth", ["IATA"])
    return inferred_carrier_rows(new_members(cand, dim_carrier, ["CarrierID"]))


def new_airframes(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Airframe rows for the known tails of months whose airframe step ran."""
    ran = batches.join(months_where(outcomes, F.col("AirframesRan")), "FileMonth", "left_semi")
    tails = airframe_tails(ran).select("TailNumber").distinct()
    return empty_airframe_stats(tails)


class Warehouse:
    """Tables of a warehouse.  Each is built on first use, so a job that needs
    only the fact never plans the dimensions."""

    def __init__(self, **builders):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        builders = self.__dict__.get("_builders", {})
        if name not in builders:
            raise AttributeError(name)
        if name not in self._built:
            b = builders[name]
            self._built[name] = b() if callable(b) else b
        return self._built[name]


def backfilled_warehouse(
    staged: DataFrame,
    registry: DataFrame,
    keep: list[str] | None = None,
    store=None,
) -> Warehouse:
    """The warehouse that loading every month in calendar order leaves behind.

    Computed lazily from the staged rows and the carrier registry;
    :func:`contrail.plans.load.backfill_months` writes the same tables.
    ``keep`` lists raw columns carried beside the fact (in ``fact_rows``).
    ``store(df, name)``, if given, is applied to each table when first built
    (for example to write it once and read it back); later tables are then
    built from the stored ones.
    """
    from contrail.schemas import FACT_COLUMNS

    batches = with_file_month(staged)
    store = store or (lambda df, name: df)
    wh: Warehouse

    def carrier_members() -> DataFrame:
        seed = dim_carrier_seed(registry)
        return store(seed.unionByName(new_carriers(batches, wh.outcomes, seed)), "carrier_members")

    def fact_rows() -> DataFrame:
        months = months_where(wh.outcomes, F.col("Outcome") == "loaded")
        return wh.month_rows.join(months, "FileMonth", "left_semi").drop("FileMonth")

    wh = Warehouse(
        month_rows=lambda: store(month_fact_rows(batches, keep), "month_rows"),
        outcomes=lambda: store(month_outcomes(batches, month_rows=wh.month_rows), "outcomes"),
        fact_rows=fact_rows,
        fact=lambda: wh.fact_rows.select(*FACT_COLUMNS),
        dim_date=lambda: store(new_dates(batches, wh.outcomes), "dim_date"),
        dim_airport=lambda: store(new_airports(batches, wh.outcomes), "dim_airport"),
        carrier_members=carrier_members,
        dim_carrier=lambda: update_from(wh.carrier_members, carrier_fleet(wh.fact), ["CarrierID"]),
        airframe_members=lambda: store(new_airframes(batches, wh.outcomes), "airframe_keys"),
        dim_airframe=lambda: update_from(wh.airframe_members, airframe_stats(wh.fact), ["TailNumber"]),
    )
    return wh

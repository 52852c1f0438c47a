"""Writing the warehouse: a month at a time, or every month in resumable passes.

Layout under the warehouse folder: ``fact_flight`` (Parquet partitioned by
``FlightMonth``), ``dim_date``, ``dim_airport``, ``dim_carrier``,
``dim_airframe``, ``staging`` and ``_progress``.

Order of one pass, as in the monthly pipeline: stage the batch; append new
calendar days, airports, carriers (seeded, then inferred) and airframes; write
the fact months that passed validation; refresh airframe and carrier
statistics over the whole fact.  Validation finishes before anything is
written to the fact, so a rejected month leaves it unchanged.  A forced load
replaces exactly its month's partition.

Atomicity is that of Parquet folders: a crash while the fact is written can
leave part of a month.  One writer is assumed; rerun with ``force`` to repair.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dimensions import LoadError, dim_carrier_seed
from contrail.operators.stats import airframe_stats, carrier_fleet, update_from
from contrail.plans.warehouse import (
    month_fact_rows,
    month_outcomes,
    months_where,
    new_airframes,
    new_airports,
    new_carriers,
    new_dates,
    with_file_month,
)
from contrail.schemas import (
    DIM_AIRFRAME_SCHEMA,
    DIM_AIRPORT_SCHEMA,
    DIM_CARRIER_SCHEMA,
    DIM_DATE_SCHEMA,
    FACT_SCHEMA,
    STAGED_COLUMNS,
)
from contrail.sources.tables import (
    append_missing,
    append_rows,
    materialize,
    read_or_empty,
    replace_partitions,
    replace_table,
    table_exists,
)

TABLES = {
    "fact_flight": FACT_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_airport": DIM_AIRPORT_SCHEMA,
    "dim_carrier": DIM_CARRIER_SCHEMA,
    "dim_airframe": DIM_AIRFRAME_SCHEMA,
}


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_or_empty(spark, table_path(warehouse, name), TABLES[name])


def stored_months(spark: SparkSession, warehouse: str) -> list[int]:
    """Months the stored fact holds, from its partition folders (no data is read)."""
    path = table_path(warehouse, "fact_flight")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    months = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("FlightMonth="):
            inner = [s for s in fs.listStatus(st.getPath()) if not s.getPath().getName().startswith(("_", "."))]
            if inner:
                months.append(int(name.split("=", 1)[1]))
    return sorted(months)


def load_months(
    spark: SparkSession,
    staged: DataFrame,
    registry: DataFrame,
    warehouse: str,
    months: list[int] | None = None,
    force: bool = False,
    refresh: bool = True,
) -> DataFrame:
    """Load the given months (``yyyyMM``; all months with files by default) in one pass.

    Returns one row per month with its outcome, error code, repeated keys and
    the month's fact rows afterwards.  Never raises for a bad month; see
    :func:`load_month` for the raising single-month entry point.  With
    ``refresh`` off, airframe and carrier statistics are left for the caller
    to refresh once after several passes.
    """
    if months is not None:
        # a prefix reaches the scan as a pushed filter; the month taken from the whole name doesn't
        named = [F.col("SourceFile").startswith(f"otp_{m // 100:04d}_{m % 100:02d}") for m in months]
        staged = staged.where(reduce(or_, named, F.lit(False)))
    batches = with_file_month(staged)
    if months is not None:
        batches = batches.where(F.col("FileMonth").isin([int(m) for m in months]))
    replace_table(batches.select(*STAGED_COLUMNS), table_path(warehouse, "staging"))
    batches = with_file_month(spark.read.parquet(table_path(warehouse, "staging")))

    present = stored_months(spark, warehouse)
    loaded = spark.createDataFrame([(m,) for m in present], "FlightMonth int")
    typed = materialize(month_fact_rows(batches), "month-rows")
    outcomes = materialize(month_outcomes(batches, loaded, force, month_rows=typed))

    append_missing(spark, new_dates(batches, outcomes), table_path(warehouse, "dim_date"), ["FlightDate"], DIM_DATE_SCHEMA)
    append_missing(spark, new_airports(batches, outcomes), table_path(warehouse, "dim_airport"), ["AirportID"], DIM_AIRPORT_SCHEMA)
    carrier_path = table_path(warehouse, "dim_carrier")
    if not outcomes.where("DimensionsRan").isEmpty():  # carriers follow the calendar, which a batch without dates stops
        append_missing(spark, dim_carrier_seed(registry), carrier_path, ["CarrierID"], DIM_CARRIER_SCHEMA)
    carriers = read_or_empty(spark, carrier_path, DIM_CARRIER_SCHEMA)
    append_rows(new_carriers(batches, outcomes, carriers), carrier_path)
    append_missing(spark, new_airframes(batches, outcomes), table_path(warehouse, "dim_airframe"), ["TailNumber"], DIM_AIRFRAME_SCHEMA)

    fact_path = table_path(warehouse, "fact_flight")
    rows = typed.join(months_where(outcomes, F.col("Outcome") == "loaded"), "FileMonth", "left_semi").select(*FACT_SCHEMA.fieldNames())
    wrote = outcomes.where(F.col("Outcome") == "loaded").limit(1).count() > 0
    if wrote:
        replace_partitions(rows, fact_path, "FlightMonth")

    # Statistics depend only on the fact: when no month was written they are already current.
    if refresh and wrote:
        refresh_statistics(spark, warehouse)
    fact = read_warehouse_table(spark, warehouse, "fact_flight")
    if months is not None:
        fact = fact.where(F.col("FlightMonth").isin([int(m) for m in months]))  # prunes to the loaded partitions
    counts = fact.groupBy(F.col("FlightMonth").alias("FileMonth")).agg(F.count(F.lit(1)).alias("FactRows"))
    out = outcomes.join(F.broadcast(counts), "FileMonth", "left")
    return out.select(
        F.col("FileMonth").alias("FlightMonth"),
        "Outcome",
        "ErrorCode",
        "DuplicateKeys",
        F.coalesce(F.col("FactRows"), F.lit(0)).cast("long").alias("FactRows"),
    )


def refresh_statistics(spark: SparkSession, warehouse: str) -> None:
    """Recompute airframe and carrier statistics over the whole stored fact.

    Matched rows take the new values; rows without qualifying flights keep
    theirs.  The new tables are checkpointed before they replace the old ones.
    """
    fact = read_warehouse_table(spark, warehouse, "fact_flight")
    refresh_table(spark, warehouse, "dim_airframe", airframe_stats(fact), ["TailNumber"])
    refresh_table(spark, warehouse, "dim_carrier", carrier_fleet(fact), ["CarrierID"])


def refresh_table(spark: SparkSession, warehouse: str, name: str, stats: DataFrame, keys: list[str]) -> None:
    """Rewrite a stored dimension, if there is one, with new values for the rows that ``stats`` matches."""
    path = table_path(warehouse, name)
    if table_exists(spark, path):
        replace_table(materialize(update_from(read_warehouse_table(spark, warehouse, name), stats, keys)), path)


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row count of each warehouse table."""
    rows = [(name, read_warehouse_table(spark, warehouse, name).count()) for name in TABLES]
    return spark.createDataFrame(rows, "TableName string, RowsAfter bigint")


def load_month(
    spark: SparkSession,
    staged: DataFrame,
    registry: DataFrame,
    warehouse: str,
    year: int,
    month: int,
    force: bool = False,
    raise_errors: bool = True,
) -> DataFrame:
    """Load one month's files end to end; one row per table with its count and the fact outcome.

    Raises :class:`LoadError` (with 50001 or 50002 where they apply) when the
    month errs or is rejected; dimension rows added before the failure stay.
    """
    ym = year * 100 + month
    result = load_months(spark, staged, registry, warehouse, [ym], force)
    row = result.first()
    outcome, code = ("error", 50002) if row is None else (row["Outcome"], row["ErrorCode"])
    if raise_errors and outcome in ("error", "rejected"):
        raise LoadError(f"month {ym} {outcome}", code)
    return table_counts(spark, warehouse).withColumn("FactOutcome", F.lit(outcome))


def fact_month_result(result: DataFrame) -> DataFrame:
    """The fact step's one-row summary: outcome, error code, repeated keys, rows of the month."""
    return result.select("Outcome", "ErrorCode", "DuplicateKeys", "FactRows")


def backfill_months(
    spark: SparkSession,
    staged: DataFrame,
    registry: DataFrame,
    warehouse: str,
    months_per_pass: int = 12,
) -> DataFrame:
    """Load every month with files, in calendar order, resumable after a stop.

    Months are loaded in passes of ``months_per_pass``; after each pass its
    outcomes are appended to ``_progress``.  A restart skips recorded months.
    Months that are already stored stay as they are.  Only those that a pass had
    started and not recorded when it stopped are reloaded with ``force``, so the end
    state does not depend on where it stopped.
    Statistics are refreshed once, after the last pass (also on a restart that
    finds every month recorded, since a stop may have come just before it).
    """
    progress_path = table_path(warehouse, "_progress")
    schema = "FlightMonth int, Outcome string, ErrorCode int, DuplicateKeys bigint"
    months = [
        r["FileMonth"]
        for r in with_file_month(staged).select("FileMonth").distinct().orderBy("FileMonth").collect()
    ]
    done = set()
    if table_exists(spark, progress_path):
        done = {r["FlightMonth"] for r in spark.read.parquet(progress_path).select("FlightMonth").collect()}
    started_path = table_path(warehouse, "_started")
    started = {r["FlightMonth"] for r in read_or_empty(spark, started_path, "FlightMonth int").collect()} - done
    pending = [m for m in months if m not in done]
    for i in range(0, len(pending), months_per_pass):
        chunk = pending[i : i + months_per_pass]
        present = set(stored_months(spark, warehouse))
        append_rows(spark.createDataFrame([(m,) for m in chunk if m not in present], "FlightMonth int"), started_path)
        for force in (False, True):
            if part := [m for m in chunk if (m in started) == force]:
                result = load_months(spark, staged, registry, warehouse, part, force=force, refresh=False)
                append_rows(result.select("FlightMonth", "Outcome", "ErrorCode", "DuplicateKeys"), progress_path)
    refresh_statistics(spark, warehouse)
    progress = spark.read.schema(schema).parquet(progress_path) if table_exists(spark, progress_path) else spark.createDataFrame([], schema)
    fact = read_warehouse_table(spark, warehouse, "fact_flight")
    counts = fact.groupBy("FlightMonth").agg(F.count(F.lit(1)).alias("FactRows"))
    out = progress.join(counts, "FlightMonth", "left")
    return out.select("FlightMonth", "Outcome", F.coalesce("FactRows", F.lit(0)).cast("long").alias("FactRows"))


# ---------------------------------------------------------------- jobs over a data folder


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    from contrail.sources.tables import read_table

    return read_table(spark, root, "ontime_rows"), read_table(spark, root, "carrier_registry")


def _warehouse_folder(spark: SparkSession, warehouse: str | None) -> str:
    from contrail.sources.tables import shared_scratch

    return warehouse or shared_scratch(spark, "warehouse")


def monthly_load_job(
    spark: SparkSession, root: str, year: int = 2003, month: int = 1, force: bool = False, warehouse: str | None = None
) -> DataFrame:
    """Load one month into a warehouse (a fresh one by default); table counts and the fact outcome.

    Raises when the month has no files, errs or is rejected; the fact is unchanged then.
    """
    staged, registry = _inputs(spark, root)
    wh = _warehouse_folder(spark, warehouse)
    return load_month(spark, staged, registry, wh, year, month, force)


def fact_month_load_job(
    spark: SparkSession, root: str, year: int = 2003, month: int = 1, force: bool = False, warehouse: str | None = None
) -> DataFrame:
    """Write one month of the fact (dimensions first) and summarise the fact step.

    Raises when the month has no files, no row of its own, or is rejected; the fact is unchanged
    then, and the exception carries the summary as ``outcome``.
    """
    staged, registry = _inputs(spark, root)
    wh = _warehouse_folder(spark, warehouse)
    result = load_months(spark, staged, registry, wh, [year * 100 + month], force)
    row = result.first()
    if row is None or row["ErrorCode"] is not None:
        raise LoadError(f"month {year * 100 + month} has nothing to load", 50002 if row is None else row["ErrorCode"], row)
    if row["Outcome"] in ("rejected", "error"):
        raise LoadError(f"month {year * 100 + month} rejected: {row['DuplicateKeys']} repeated keys", outcome=row)
    return fact_month_result(result)


def backfill_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Backfill every month of the folder's staged rows into a warehouse (fresh by default)."""
    staged, registry = _inputs(spark, root)
    return backfill_months(spark, staged, registry, _warehouse_folder(spark, warehouse))


def period_exists(spark: SparkSession, warehouse: str, year: int, month: int) -> bool:
    """Whether the stored fact holds any row of the month (its partition folder is non-empty)."""
    return (year * 100 + month) in stored_months(spark, warehouse)


def load_period(
    spark: SparkSession, df: DataFrame, target: str, year: int, month: int, force: bool = False, column: str = "FlightMonth"
) -> str:
    """Write one month of a table partitioned by ``column``; returns ``loaded`` or ``skipped``.

    Raises 50001 when ``df`` has no row of the month.  Without ``force`` a month
    the target already holds is left alone; with it, exactly that partition is
    replaced.
    """
    ym = year * 100 + month
    rows = df.where(F.col(column) == ym)
    if rows.isEmpty():
        raise LoadError(f"no row in {ym}", 50001)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{column}={ym}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not force and fs.exists(p) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p)):
        return "skipped"
    replace_partitions(rows, target, column)
    return "loaded"


def write_warehouse(spark: SparkSession, tables, warehouse: str) -> None:
    """Store a computed warehouse (for example the derived backfill) in the warehouse layout.

    ``tables`` has ``fact``, ``dim_date``, ``dim_airport``, ``dim_carrier`` and
    ``dim_airframe``; the fact is partitioned by month.
    """
    replace_table(tables.fact.select(*[f.name for f in FACT_SCHEMA.fields]), table_path(warehouse, "fact_flight"), ["FlightMonth"])
    for name in ["dim_date", "dim_airport", "dim_carrier", "dim_airframe"]:
        schema = TABLES[name]
        getattr(tables, name).select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(table_path(warehouse, name))


def stored_warehouse(spark: SparkSession, warehouse: str):
    """The tables a load or backfill wrote, as a :class:`~contrail.plans.warehouse.Warehouse` for reports."""
    from contrail.plans.warehouse import Warehouse

    return Warehouse(
        fact=lambda: read_warehouse_table(spark, warehouse, "fact_flight"),
        dim_date=lambda: read_warehouse_table(spark, warehouse, "dim_date"),
        dim_airport=lambda: read_warehouse_table(spark, warehouse, "dim_airport"),
        dim_carrier=lambda: read_warehouse_table(spark, warehouse, "dim_carrier"),
        carrier_members=lambda: read_warehouse_table(spark, warehouse, "dim_carrier"),
        dim_airframe=lambda: read_warehouse_table(spark, warehouse, "dim_airframe"),
    )

"""Strict loads: a month's staged rows are stored with types only if every value converts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import is_data_row, month_of_file
from contrail.operators.dimensions import LoadError
from contrail.operators.quality import strict_conversions
from contrail.sources.tables import Scratch, materialize, read_table, replace_partitions, shared_scratch


def strict_rows(staged: DataFrame) -> DataFrame:
    """Typed rows under their raw column names, with ``FileMonth`` and ``FailedColumns``.

    The month is that of the file's name.  Headers and empty lines are left out, as are rows of
    files that name no month.
    """
    typed = strict_conversions()
    failed = F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in typed.items()])
    rows = staged.where(is_data_row()).select(
        month_of_file("SourceFile").alias("FileMonth"), "SourceFile", *[value.alias(c) for c, value in typed.items()],
        F.filter(failed, lambda c: c.isNotNull()).alias("FailedColumns"),
    )
    return rows.where("FileMonth is not null")


def load_strict_months(spark: SparkSession, staged: DataFrame, target: str) -> DataFrame:
    """Store the months of ``staged`` whose values all convert, partitioned by ``FileMonth``.

    Returns per month ``Outcome`` (loaded or failed), ``RowsRead``, ``FailedRows``, ``StoredRows``
    and ``FailedColumns``.  All months are typed and judged in one pass before anything reaches
    ``target``.  A loaded month replaces its partition, so that a rerun changes nothing; a failed
    one leaves ``target`` as it is.
    """
    with Scratch(spark) as scratch:
        rows = scratch.keep(strict_rows(staged), "strict-rows")
        columns = F.array(*[F.when(F.count_if(F.array_contains("FailedColumns", c)) > 0, F.lit(c)) for c in strict_conversions()])
        bad = F.count_if(F.size("FailedColumns") > 0)
        judged = rows.groupBy("FileMonth").agg(
            F.when(bad == 0, F.lit("loaded")).otherwise(F.lit("failed")).alias("Outcome"),
            F.count("*").alias("RowsRead"), bad.alias("FailedRows"),
            F.when(bad == 0, F.count("*")).otherwise(F.lit(0)).alias("StoredRows"),
            F.filter(columns, lambda c: c.isNotNull()).alias("FailedColumns"),
        )
        judged = materialize(judged, "strict-outcomes")
        # one value for each month of the calendar
        good = [r.FileMonth for r in judged.where("Outcome = 'loaded'").select("FileMonth").collect()]
        if good:
            replace_partitions(rows.where(F.col("FileMonth").isin(good)).drop("FailedColumns"), target, "FileMonth")
    return judged


def load_strict_month(spark: SparkSession, staged: DataFrame, target: str, year: int, month: int) -> DataFrame:
    """Load one month, or raise :class:`LoadError` naming the columns that don't convert and store nothing of it."""
    outcome = load_strict_months(spark, staged.where(F.col("SourceFile").startswith(f"otp_{year:04d}_{month:02d}")), target)
    row = outcome.first()
    if row is None:
        raise LoadError(f"no rows for {year}-{month:02d}")
    if row.Outcome == "failed":
        raise LoadError(f"{row.FailedRows} rows of {year}-{month:02d} do not convert: {', '.join(row.FailedColumns)}")
    return outcome


def strict_load_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every month of the folder's staged rows strictly; one row per month with its outcome."""
    outcome = load_strict_months(spark, read_table(spark, root, "ontime_rows"), target or shared_scratch(spark, "strict"))
    return outcome.select("FileMonth", "Outcome", "RowsRead", "FailedRows", "StoredRows")

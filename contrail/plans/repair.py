"""Repair months that a load rejected: repeats collapse, rows that break a rule are set aside, the rest loads."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.load import refresh_statistics, table_path, write_warehouse
from contrail.plans.warehouse import month_fact_rows, with_file_month
from contrail.schemas import FACT_COLUMNS, STAGED_COLUMNS
from contrail.sources.tables import Scratch, materialize, read_table, replace_partitions, shared_scratch

RESULT = "FlightMonth int, BatchRows long, RepeatsRemoved long, Quarantined long, FactRows long"


def repaired_rows(staged: DataFrame, months: list[int]) -> DataFrame:
    """Typed rows of the months, one for equal source records, with ``Copies`` and ``FailedRule``.

    Of rows that still share a flight key none is known to be right, so all fail.  A carrier or
    airport that a row names is in its dimension, which takes in whole batches; only a missing id fails.
    """
    named = [F.col("SourceFile").startswith(f"otp_{m // 100:04d}_{m % 100:02d}") for m in months]
    record = F.to_json(F.struct(*[c for c in STAGED_COLUMNS if c != "SourceFile"]), {"ignoreNullFields": "true"})
    batches = with_file_month(staged.where(reduce(or_, named, F.lit(False)))).withColumn("RowData", record)
    rows = month_fact_rows(batches, keep=["RowData"]).groupBy(*FACT_COLUMNS, "RowData").agg(F.count("*").alias("Copies"))
    rows = materialize(rows, "distinct-records")
    repeated = rows.groupBy("FlightMonth", "FlightKey").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n").withColumn("_repeated", F.lit(True))
    missing = F.col("CarrierID").isNull() | F.col("OriginAirportID").isNull() | F.col("DestAirportID").isNull()
    rule = F.when(F.col("_repeated"), "repeated key").when(missing, "missing reference").when(F.length("TailNumber") > 10, "tail too long")
    return rows.join(repeated, ["FlightMonth", "FlightKey"], "left").withColumn("FailedRule", rule).drop("_repeated")


def repair_months(spark: SparkSession, staged: DataFrame, warehouse: str, months: list[int]) -> DataFrame:
    """Load what is sound of the given months into a stored warehouse; one row per month says what became of its rows.

    Rows set aside go to ``month_quarantine`` with their reason.  Both tables are replaced month by
    month, so that other months stay as they are and a second run changes nothing.
    """
    if not months:
        return spark.createDataFrame([], RESULT)
    with Scratch(spark) as scratch:
        rows = scratch.keep(repaired_rows(staged, months), "repaired-rows")
        sound = rows.where("FailedRule is null")
        aside = rows.where("FailedRule is not null").select("FlightKey", "FailedRule", "RowData", "FlightMonth")
        for part, table in ((sound.select(*FACT_COLUMNS), "fact_flight"), (aside, "month_quarantine")):
            replace_partitions(part, table_path(warehouse, table), "FlightMonth")
        refresh_statistics(spark, warehouse)
        failed = F.count_if(F.col("FailedRule").isNotNull())
        return materialize(rows.groupBy("FlightMonth").agg(
            F.sum("Copies").alias("BatchRows"), F.sum(F.col("Copies") - 1).alias("RepeatsRemoved"), failed.alias("Quarantined"),
            (F.count("*") - failed).alias("FactRows"),
        ), "repaired-months")


def repair_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Repair every month that the backfill of a warehouse rejected.

    Without ``warehouse``, a fresh one is stored from all staged rows first.
    """
    from contrail.plans.reports import loaded_warehouse

    if warehouse is None:
        loaded = loaded_warehouse(spark, root)
        warehouse = shared_scratch(spark, "warehouse")
        write_warehouse(spark, loaded, warehouse)
        outcomes = loaded.outcomes.withColumnRenamed("FileMonth", "FlightMonth")
    else:
        outcomes = spark.read.parquet(table_path(warehouse, "_progress"))
    months = sorted(r.FlightMonth for r in outcomes.where("Outcome = 'rejected'").select("FlightMonth").distinct().collect())
    return repair_months(spark, read_table(spark, root, "ontime_rows"), warehouse, months)

"""A stored monthly report that restatements keep current, month by month.

The report is partitioned by month like the fact.  When flights are restated, only the months that
really changed are counted again from their own partitions.  Which months are due is stored before
the fact is rewritten: after a stop in between, the next run still counts them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.load import read_warehouse_table, table_path, write_warehouse
from contrail.plans.revisions import upsert_revisions
from contrail.sources.tables import materialize, read_or_empty, read_table, replace_partitions, replace_table, shared_scratch

REPORT = "FlightMonth int, CarrierID int, Flights long, CancelledFlights long, FlownFlights long, OnTimeFlights long"

#: Restatements released from here on are merged by default.
SINCE = dt.datetime(2006, 12, 1)


def monthly_report(fact: DataFrame) -> DataFrame:
    """Flights per month and carrier: all, cancelled, flown, and flown that arrived within ten minutes of schedule."""
    flown = F.col("Cancelled") == F.lit(False)
    return fact.groupBy("FlightMonth", "CarrierID").agg(
        F.count("*").alias("Flights"), F.count_if("Cancelled").alias("CancelledFlights"), F.count_if(flown).alias("FlownFlights"),
        F.count_if(flown & F.col("ArrDelay").between(-10, 10)).alias("OnTimeFlights"),
    )


def build_report(spark: SparkSession, warehouse: str) -> None:
    """Store the report over the whole fact."""
    replace_table(monthly_report(read_warehouse_table(spark, warehouse, "fact_flight")), table_path(warehouse, "monthly_report"), ["FlightMonth"])


def refresh_report(spark: SparkSession, revisions: DataFrame, registry: DataFrame, warehouse: str) -> DataFrame:
    """Merge restatements into the stored fact, bring the stored report up to date and return it.

    ``Refreshed`` tells the months that this run counted again.  The files of other months are
    neither read nor rewritten.
    """
    report, due = table_path(warehouse, "monthly_report"), table_path(warehouse, "report_due")

    def due_months() -> set[int]:
        return {r.FlightMonth for r in read_or_empty(spark, due, "FlightMonth int").collect()}

    def note(months: list[int]) -> None:
        rows = [(m,) for m in sorted(due_months().union(months))]
        replace_table(spark.createDataFrame(rows, "FlightMonth int"), due)

    upsert_revisions(spark, revisions, registry, warehouse, before_write=note)
    months = sorted(due_months())
    if months:
        fact = read_warehouse_table(spark, warehouse, "fact_flight")
        replace_partitions(monthly_report(fact.where(F.col("FlightMonth").isin(months))), report, "FlightMonth")
        replace_table(spark.createDataFrame([], "FlightMonth int"), due)
    stored = read_or_empty(spark, report, REPORT)
    return stored.select(*[c.split()[0] for c in REPORT.split(", ")], F.col("FlightMonth").isin(months).alias("Refreshed"))


def report_refresh_job(spark: SparkSession, root: str, since: dt.datetime = SINCE, warehouse: str | None = None) -> DataFrame:
    """Merge the folder's restatements released since a time, and refresh the report of a warehouse.

    Without ``warehouse``, a fresh one is stored from all staged rows, with its report.
    """
    from contrail.plans.reports import loaded_warehouse

    if warehouse is None:
        warehouse = shared_scratch(spark, "warehouse")
        write_warehouse(spark, loaded_warehouse(spark, root), warehouse)
        build_report(spark, warehouse)
    revisions = read_table(spark, root, "ontime_revisions").where(F.col("ReleasedAt") >= F.lit(since))
    return materialize(refresh_report(spark, revisions, read_table(spark, root, "carrier_registry"), warehouse), "monthly-report")

"""Jobs that keep single tables of a stored warehouse current.

Each takes the folder of a warehouse.  Without one, the job works on a fresh warehouse that it
fills from the data folder first.  A second run on the same warehouse changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dimensions import dim_carrier_seed, infer_carriers
from contrail.operators.rotations import continuous_hops
from contrail.operators.stats import airframe_stats, carrier_fleet
from contrail.plans import checks, reports
from contrail.plans.load import read_warehouse_table, refresh_table, table_path, TABLES
from contrail.schemas import FACT_SCHEMA
from contrail.sources.tables import append_missing, append_rows, materialize, replace_table, shared_scratch


def _append(spark: SparkSession, rows: DataFrame, warehouse: str | None, name: str, key: str) -> DataFrame:
    """Append the rows whose key the stored dimension lacks; returns the dimension afterwards."""
    warehouse = warehouse or shared_scratch(spark, "warehouse")
    append_missing(spark, rows, table_path(warehouse, name), [key], TABLES[name])
    return read_warehouse_table(spark, warehouse, name)


def append_dates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add the days of all staged rows to the calendar."""
    return _append(spark, reports.dim_date_report(spark, root), warehouse, "dim_date", "FlightDate")


def append_airports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add new airports with the attributes of their first month."""
    return _append(spark, reports.dim_airport_report(spark, root), warehouse, "dim_airport", "AirportID")


def append_carriers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add the registry's carriers."""
    return _append(spark, reports.dim_carrier_seed_report(spark, root), warehouse, "dim_carrier", "CarrierID")


def append_airframes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add the known tails of every month, but for months with a tail too long for its column."""
    return _append(spark, reports.dim_airframe_keys_report(spark, root), warehouse, "dim_airframe", "TailNumber")


def append_inferred_carriers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Seed the carriers, then add those that only flights name; returns the rows added by inference."""
    warehouse = warehouse or shared_scratch(spark, "warehouse")
    stored = _append(spark, dim_carrier_seed(reports.carrier_registry(spark, root)), warehouse, "dim_carrier", "CarrierID")
    added = materialize(infer_carriers(reports.staged_rows(spark, root), stored), "inferred-carriers")
    append_rows(added, table_path(warehouse, "dim_carrier"))
    return added


def _refresh(spark: SparkSession, root: str, warehouse: str | None, name: str, key: str, measure: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Rewrite a stored dimension with what ``measure`` finds in the fact; returns both."""
    if warehouse is None:
        loaded = reports.loaded_warehouse(spark, root)
        warehouse, fact = shared_scratch(spark, "warehouse"), loaded.fact
        append_rows(loaded.airframe_members if name == "dim_airframe" else loaded.carrier_members, table_path(warehouse, name))
    else:
        fact = read_warehouse_table(spark, warehouse, "fact_flight")
    found = materialize(measure(fact), "statistics")
    refresh_table(spark, warehouse, name, found.select(key, *[c for c in found.columns if c != key and c in TABLES[name].fieldNames()]), [key])
    return read_warehouse_table(spark, warehouse, name), found


def refresh_airframes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store each airframe's lifetime use; returns the dimension."""
    return _refresh(spark, root, warehouse, "dim_airframe", "TailNumber", airframe_stats)[0]


def refresh_fleets(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store each carrier's fleet list and size; returns the dimension."""
    return _refresh(spark, root, warehouse, "dim_carrier", "CarrierID", carrier_fleet)[0]


def refresh_hops(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store each airframe's longest and mean chain of connected legs; returns the chains' figures."""
    return _refresh(spark, root, warehouse, "dim_airframe", "TailNumber", continuous_hops)[1]


def replay_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Move repaired rows from the stored quarantine to the fact months they belong to; returns those rows.

    The fact is appended to before the quarantine is rewritten: after a stop in between, a rerun
    finds the keys in the fact and adds none twice.
    """
    columns = FACT_SCHEMA.fieldNames()
    if warehouse is None:
        warehouse = shared_scratch(spark, "warehouse")
        replace_table(checks.quarantine_routing(reports.staged_rows(spark, root)), table_path(warehouse, "quarantine"))
        replace_table(reports.loaded_fact(spark, root).select(*columns), table_path(warehouse, "fact_flight"), ["FlightMonth"])
    quarantined = materialize(spark.read.parquet(table_path(warehouse, "quarantine")).withColumn("_row", F.monotonically_increasing_id()), "quarantined")
    replayed = materialize(checks.quarantine_replay(quarantined, read_warehouse_table(spark, warehouse, "fact_flight")), "replayed")
    append_rows(replayed.select(*columns), table_path(warehouse, "fact_flight"), ["FlightMonth"])
    # of equal rows only one was replayed, so only one leaves the quarantine
    same = ["FailedRule", "RowData"]
    gone = quarantined.join(replayed.select(*same), same, "left_semi").groupBy(*same).agg(F.min("_row").alias("_row")).select("_row")
    rest = quarantined.join(gone, "_row", "left_anti").drop("_row")
    replace_table(materialize(rest, "still-quarantined"), table_path(warehouse, "quarantine"))
    return replayed.select("FlightKey", "FlightDate", "CarrierID", "OriginAirportID", "FlightMonth", "FailedRule")

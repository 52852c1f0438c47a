"""Merging restated flight records into the stored fact on the flight key.

Per key the restatement with the greatest (ReleasedAt, SourceFile) wins;
exact repeated records count once, and two different records tied at the top
make the key a conflict that is not applied.  Winners replace stored rows
whole or are inserted into their own month.  Only the affected month
partitions are rewritten; each is rebuilt from a checkpointed copy, so the
write never reads the folder it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dimensions import dim_carrier_seed
from contrail.operators.fact import fact_flight_build
from contrail.plans.load import read_warehouse_table, refresh_statistics, table_path
from contrail.operators.dimensions import carrier_candidates, first_seen
from contrail.schemas import DIM_AIRFRAME_SCHEMA, DIM_AIRPORT_SCHEMA, DIM_CARRIER_SCHEMA, FACT_COLUMNS
from contrail.sources.tables import append_missing, materialize, replace_partitions


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Per flight key, the winning typed row, or a conflict marker.

    Columns: the fact columns, ``ReleasedAt``, ``IsConflict``.  Distinct rows
    are formed first and the per-key choice is a ``max`` of a struct, so it
    aggregates partially and a heavily restated key never gathers in one task.
    """
    typed = fact_flight_build(revisions, keep=["ReleasedAt", "SourceFile"]).distinct()
    rank = F.struct("ReleasedAt", "SourceFile")
    top = typed.groupBy("FlightKey").agg(F.max(rank).alias("_top"))
    at_top = typed.join(top, "FlightKey").where(rank == F.col("_top"))
    fact_cols = [c for c in FACT_COLUMNS if c != "FlightKey"]
    per_key = at_top.groupBy("FlightKey").agg(
        F.count_distinct(F.struct(*fact_cols)).alias("_versions"),
        F.min(F.struct(*fact_cols, "ReleasedAt")).alias("_row"),
    )
    return per_key.select("FlightKey", "_row.*", (F.col("_versions") > 1).alias("IsConflict"))


def planned_actions(winners: DataFrame, fact: DataFrame) -> DataFrame:
    """The winners with what each does to ``fact``: ``Action`` inserted, updated, unchanged or conflict.

    A flight's key holds its date, so only the winners' months are read.  Of these, rows are cut
    down to revised keys before whole rows are compared.
    """
    months = [r["FlightMonth"] for r in winners.select("FlightMonth").distinct().collect()]
    stored = fact.where(F.col("FlightMonth").isin(months)).join(winners.select("FlightKey"), "FlightKey", "left_semi")
    stored = stored.select("FlightKey", F.struct(*FACT_COLUMNS).alias("_stored"))
    action = (
        F.when(F.col("IsConflict"), F.lit("conflict"))
        .when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(F.col("_stored") == F.struct(*FACT_COLUMNS), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return winners.join(stored, "FlightKey", "left").withColumn("Action", action).drop("_stored")


def changed_months(actions: DataFrame) -> list[int]:
    """Months in which a flight was inserted or updated; at most as many as the calendar has."""
    changed = actions.where(F.col("Action").isin("inserted", "updated"))
    return sorted(r["FlightMonth"] for r in changed.select("FlightMonth").distinct().collect())


def upsert_revisions(
    spark: SparkSession, revisions: DataFrame, registry: DataFrame, warehouse: str,
    before_write: Callable[[list[int]], None] | None = None,
) -> DataFrame:
    """Apply restatements to the stored fact; one row per revised key with its action.

    New airports, carriers and tails reach the dimensions first; airframe and
    carrier statistics are refreshed afterwards.  Applying the same revisions
    again finds every winner unchanged.  ``before_write`` is told the months that
    are about to be rewritten.
    """
    winners = materialize(winning_revisions(revisions))
    fact = read_warehouse_table(spark, warehouse, "fact_flight")
    actions = materialize(planned_actions(winners, fact))
    months = changed_months(actions)
    if before_write:
        before_write(months)

    _append_new_members(spark, revisions, registry, warehouse)
    if months:
        changed = actions.where(F.col("Action").isin("inserted", "updated"))
        kept = fact.where(F.col("FlightMonth").isin(months)).join(changed.select("FlightKey"), "FlightKey", "left_anti")
        rebuilt = materialize(kept.select(*FACT_COLUMNS).unionByName(changed.select(*FACT_COLUMNS)))
        replace_partitions(rebuilt, table_path(warehouse, "fact_flight"), "FlightMonth")
        refresh_statistics(spark, warehouse)
    return actions.select(
        "FlightKey", "Action", "FlightMonth",
        F.when(~F.col("IsConflict"), F.col("ReleasedAt")).alias("ReleasedAt"),
    )


def _append_new_members(spark: SparkSession, revisions: DataFrame, registry: DataFrame, warehouse: str) -> None:
    from contrail.operators.dimensions import (
        airframe_tails,
        dim_airport_first_seen,
        empty_airframe_stats,
        inferred_carrier_rows,
        new_members,
    )

    rows = revisions.withColumn("_order", F.col("ReleasedAt"))
    append_missing(spark, dim_airport_first_seen(rows, "_order"), table_path(warehouse, "dim_airport"), ["AirportID"], DIM_AIRPORT_SCHEMA)
    carriers = read_warehouse_table(spark, warehouse, "dim_carrier").unionByName(dim_carrier_seed(registry))
    cand = first_seen(carrier_candidates(rows, "_order"), "CarrierID", "_order", ["IATA"])
    append_missing(spark, inferred_carrier_rows(new_members(cand, carriers, ["CarrierID"])), table_path(warehouse, "dim_carrier"),
                   ["CarrierID"], DIM_CARRIER_SCHEMA)
    tails = airframe_tails(rows).where(F.length("TailNumber") <= 10).select("TailNumber").distinct()
    append_missing(spark, empty_airframe_stats(tails), table_path(warehouse, "dim_airframe"), ["TailNumber"], DIM_AIRFRAME_SCHEMA)


def upsert_revisions_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply the folder's restatements to a warehouse.

    Without ``warehouse``, a fresh one is stored from the backfilled warehouse
    of the folder's staged rows (the same tables a backfill writes).
    """
    from contrail.plans.load import write_warehouse
    from contrail.plans.reports import loaded_warehouse
    from contrail.sources.tables import read_table, shared_scratch

    registry = read_table(spark, root, "carrier_registry")
    wh = warehouse
    if wh is None:
        wh = shared_scratch(spark, "warehouse")
        write_warehouse(spark, loaded_warehouse(spark, root), wh)
    return upsert_revisions(spark, read_table(spark, root, "ontime_revisions"), registry, wh)

"""Warnings of tight turns while flight records stream in.

An aircraft whose next leg leaves too soon after it really lands can't leave on time.  Records come
month by month, within a month in any order, so that a leg's next departure may still change after a
first warning.  The state of an aircraft is its recent legs.  Each batch writes what it changes, and
the current warnings are the latest word on each leg.  The watermark is the month that records have
reached: legs that no later record can match are forgotten.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contrail.functions import month_of_file
from contrail.operators.fact import fact_flight_build
from contrail.sources.landing import stage_lines
from contrail.streaming.landing import watched_lines

#: An aircraft needs so many minutes on the ground, and its next leg leaves at most so many after it is due.
NEEDED, LONGEST = 30, 1440

#: A scheduled arrival this far before its departure on the clock, in minutes, is on the next day.
BACKWARDS = 180

LEG = ["FlightKey", "Origin", "Dest", "Leaves", "Due", "Delay"]
UPDATES = "FlightKey long, TailNumber string, AirportID int, Due long, Delay long, Next long"

#: Stands for an arrival delay that isn't known.
UNKNOWN = 1 << 20


def leg_records(staged: DataFrame) -> DataFrame:
    """Flown legs dated in their file's month, with times in minutes since 1970 and the month's start as event time."""
    month = month_of_file("SourceFile")
    typed = fact_flight_build(staged, keep=["SourceFile"]).where((F.col("FlightMonth") == month) & (F.col("Cancelled") == F.lit(False)))
    day = F.datediff("FlightDate", F.lit("1970-01-01")).cast("long") * 1440
    overnight = F.when(F.col("SchedDepTime") - F.col("SchedArrTime") > BACKWARDS, 1440).otherwise(0)
    legs = typed.select(
        "TailNumber", "FlightKey", F.coalesce("OriginAirportID", F.lit(-1)).alias("Origin"), F.coalesce("DestAirportID", F.lit(-2)).alias("Dest"),
        (day + F.col("SchedDepTime")).alias("Leaves"), (day + F.col("SchedArrTime") + overnight).alias("Due"),
        F.coalesce("ArrDelay", F.lit(UNKNOWN)).alias("Delay"),
        F.timestamp_seconds(F.datediff(F.trunc("FlightDate", "month"), F.lit("1970-01-01")) * 86400).alias("Month"),
    )
    return legs.where("TailNumber is not null and Leaves is not null and Due is not null")


def next_departures(legs: set[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """For each leg that has one, the aircraft's earliest departure from where it lands, once it is due."""
    leaving = defaultdict(list)
    for leg in legs:
        leaving[leg[1]].append(leg[3])
    for times in leaving.values():
        times.sort()
    found = {}
    for leg in legs:
        times = leaving.get(leg[2], [])
        at = bisect_left(times, leg[4])
        if at < len(times) and times[at] <= leg[4] + LONGEST:
            found[leg] = times[at]
    return found


def _follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add an aircraft's new legs, report the legs whose next departure changed, and forget old ones."""
    if state.hasTimedOut:
        state.remove()
        return
    flat = state.get[0] if state.exists else []
    known = {tuple(flat[k : k + len(LEG)]) for k in range(0, len(flat), len(LEG))}
    legs = known.union(*(zip(*(pdf[c].tolist() for c in LEG)) for pdf in batches))
    before, after = next_departures(known), next_departures(legs)
    changed = [leg for leg in after if after[leg] != before.get(leg) and leg[5] != UNKNOWN]
    reached = state.getCurrentWatermarkMs() // 60_000
    kept = [leg for leg in legs if leg[4] + LONGEST >= reached or leg[3] + BACKWARDS >= reached]
    if kept:
        state.update(([value for leg in kept for value in leg],))
        state.setTimeoutTimestamp(max(reached + 1, *(max(leg[3], leg[4]) + LONGEST for leg in kept)) * 60_000)
    elif state.exists:
        state.remove()
    yield pd.DataFrame({
        "FlightKey": [leg[0] for leg in changed], "TailNumber": key[0], "AirportID": [leg[2] for leg in changed],
        "Due": [leg[4] for leg in changed], "Delay": [leg[5] for leg in changed], "Next": [after[leg] for leg in changed],
    })


def current_warnings(updates: DataFrame) -> DataFrame:
    """Legs that leave an aircraft too little time before its next departure, by the latest batch that changed them."""
    leg = ["FlightKey", "TailNumber", "AirportID", "Due", "Delay"]
    latest = updates.groupBy(*leg).agg(F.max_by("Next", "batch_id").alias("Next"))
    ground = (F.col("Next") - F.col("Due") - F.col("Delay")).cast("int")
    return latest.where(ground < NEEDED).select(
        "FlightKey", "TailNumber", "AirportID", F.date_add(F.lit("1970-01-01").cast("date"), F.expr("int(Next div 1440)")).alias("NextDate"),
        F.expr("int(Next % 1440)").alias("NextSchedDep"), ground.alias("GroundMinutes"),
    ).distinct()


def run_tight_turns(spark: SparkSession, folder: str, output: str, checkpoint: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read the monthly files that have arrived in ``folder`` since the last run; returns the current warnings.

    Files come in the order of their months.  A batch that is repeated after a failure replaces what
    it wrote, and a restart goes on from ``checkpoint``, so that no warning is lost or repeated.
    """
    staged = stage_lines(watched_lines(spark, folder, max_files_per_trigger)).withColumn("SourceFile", F.col("file_name"))
    # a row is late at the watermark itself, so that it stays one second behind the month
    legs = leg_records(staged).withWatermark("Month", "1 second")
    changes = legs.groupBy("TailNumber").applyInPandasWithState(_follow, UPDATES, "legs array<long>", "update", GroupStateTimeout.EventTimeTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output)

    query = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    return current_warnings(spark.read.schema(f"{UPDATES}, batch_id long").parquet(output))

"""Jobs that keep stored tables current: what they store, and that a second run changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.network import DIVERSION_COLUMNS, diversion_alternates
from contrail.plans import reports, upkeep
from contrail.plans.load import read_warehouse_table
from contrail.schemas import FACT_COLUMNS


def stored(spark, warehouse: str, name: str) -> list:
    return sorted(map(str, read_warehouse_table(spark, warehouse, name).collect()))


@pytest.mark.parametrize(("job", "name"), [
    (upkeep.append_dates, "dim_date"), (upkeep.append_airports, "dim_airport"), (upkeep.append_carriers, "dim_carrier"),
    (upkeep.append_airframes, "dim_airframe"),
])
def test_dimension_rows_are_appended_once(spark, sf0001, tmp_path, job, name):
    first = sorted(map(str, job(spark, sf0001, str(tmp_path)).collect()))
    assert first and first == stored(spark, str(tmp_path), name)
    job(spark, sf0001, str(tmp_path))
    assert stored(spark, str(tmp_path), name) == first


def test_inferred_carriers_join_the_seeded_ones(spark, sf0001, tmp_path):
    added = upkeep.append_inferred_carriers(spark, sf0001, str(tmp_path)).count()
    assert added == read_warehouse_table(spark, str(tmp_path), "dim_carrier").where("IsInferred").count() > 0
    assert upkeep.append_inferred_carriers(spark, sf0001, str(tmp_path)).count() == 0


def test_statistics_and_hops_are_stored(spark, sf0001, tmp_path):
    loaded = reports.loaded_warehouse(spark, sf0001)
    loaded.fact.write.partitionBy("FlightMonth").parquet(f"{tmp_path}/fact_flight")
    loaded.airframe_members.write.parquet(f"{tmp_path}/dim_airframe")
    hops = {r.TailNumber: r.MaxContinuousHops for r in upkeep.refresh_hops(spark, sf0001, str(tmp_path)).collect()}
    upkeep.refresh_airframes(spark, sf0001, str(tmp_path))
    rows = read_warehouse_table(spark, str(tmp_path), "dim_airframe").collect()
    assert {r.TailNumber: r.MaxContinuousHops for r in rows if r.TotalFlights} == hops


def test_replayed_rows_move_from_quarantine_to_the_fact(spark, sf001, tmp_path):
    from contrail.plans.checks import quarantine_routing

    quarantine_routing(reports.staged_rows(spark, sf001)).write.parquet(f"{tmp_path}/quarantine")
    reports.loaded_fact(spark, sf001).write.partitionBy("FlightMonth").parquet(f"{tmp_path}/fact_flight")
    held, flights = spark.read.parquet(f"{tmp_path}/quarantine").count(), read_warehouse_table(spark, str(tmp_path), "fact_flight").count()
    moved = upkeep.replay_quarantine(spark, sf001, str(tmp_path)).count()
    fact = read_warehouse_table(spark, str(tmp_path), "fact_flight")
    assert moved > 0 and fact.count() == flights + moved == fact.select("FlightKey").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() <= held - moved
    assert upkeep.replay_quarantine(spark, sf001, str(tmp_path)).count() == 0


def test_alternates_of_diverted_flights(spark):
    # Made-up flights: two to airport 1 (one lands twice at 5, then at 7), one that wasn't diverted.
    rows = [(1, 1, True, True, "5", "10.00", "5", "20.00", "7", None), (2, 1, True, False, "7", "40.00", "x", None, None, None),
            (3, 1, False, None, "9", "1.00", None, None, None, None)]
    names = "FlightKey long, DestAirportID int, Diverted boolean, DivReachedDest boolean, " + ", ".join(f"{c} string" for c in DIVERSION_COLUMNS[:6])
    fact = spark.createDataFrame(rows, names).withColumns({c: F.lit(None).cast("string") for c in DIVERSION_COLUMNS[6:]})
    found = sorted(tuple(r) for r in diversion_alternates(fact).collect())
    assert found == [(1, 5, 1, 2, 1, 1, 15.0), (1, 7, 2, 2, 2, 1, 40.0)]
    assert "DivReachedDest" in FACT_COLUMNS

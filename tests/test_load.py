"""Warehouse loads: rerun, forced reload, rejection, errors and a resumable backfill."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.operators.dimensions import LoadError
from contrail.plans import load
from contrail.plans.repair import repair_job
from contrail.plans.warehouse import backfilled_warehouse
from contrail.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return read_table(spark, sf0001, "ontime_rows"), read_table(spark, sf0001, "carrier_registry")


def fact_rows(spark, wh):
    return sorted(tuple(r) for r in load.read_warehouse_table(spark, wh, "fact_flight").collect())


def test_rerun_changes_nothing_and_force_replaces_only_its_month(spark, inputs):
    staged, registry = inputs
    wh = tempfile.mkdtemp(prefix="wh-")
    load.load_month(spark, staged, registry, wh, 2003, 1)
    load.load_month(spark, staged, registry, wh, 2003, 2)
    before = fact_rows(spark, wh)
    counts = load.load_month(spark, staged, registry, wh, 2003, 1)
    assert counts.first()["FactOutcome"] == "skipped"
    assert fact_rows(spark, wh) == before
    changed = staged.withColumn("ArrDelay", F.when(F.col("SourceFile").startswith("otp_2003_01"), F.lit("99.00")).otherwise(F.col("ArrDelay")))
    load.load_month(spark, changed, registry, wh, 2003, 1)
    assert fact_rows(spark, wh) == before
    load.load_month(spark, changed, registry, wh, 2003, 1, force=True)
    fact = load.read_warehouse_table(spark, wh, "fact_flight")
    assert fact.where("FlightMonth = 200301 AND ArrDelay <> 99").count() == 0
    assert sorted(tuple(r) for r in fact.where("FlightMonth = 200302").collect()) == [r for r in before if r[-1] == 200302]


def test_rejected_month_leaves_fact_unchanged_and_raises(spark, inputs):
    staged, registry = inputs
    wh = tempfile.mkdtemp(prefix="wh-")
    load.load_month(spark, staged, registry, wh, 2003, 3)
    before = fact_rows(spark, wh)
    # Made-up defect: every row of the month repeated, so every key occurs twice.
    doubled = staged.unionByName(staged.where(F.col("SourceFile").startswith("otp_2003_03")))
    with pytest.raises(LoadError):
        load.load_month(spark, doubled, registry, wh, 2003, 3, force=True)
    assert fact_rows(spark, wh) == before


def test_month_without_files_raises_50002(spark, inputs):
    staged, registry = inputs
    wh = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(LoadError) as err:
        load.load_month(spark, staged, registry, wh, 1999, 1)
    assert err.value.code == 50002


def test_backfill_resumes_and_matches_the_derived_warehouse(spark, inputs):
    staged, registry = inputs
    wh = tempfile.mkdtemp(prefix="wh-")
    # Stop after the first year: run on the first twelve months only, then restart over everything.
    early = staged.where(F.col("SourceFile") < "otp_2004")
    load.backfill_months(spark, early, registry, wh, months_per_pass=6)
    out = load.backfill_months(spark, staged, registry, wh, months_per_pass=24)
    again = load.backfill_months(spark, staged, registry, wh)
    assert out.columns == ["FlightMonth", "Outcome", "FactRows"]
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    assert {r["Outcome"] for r in out.collect()} <= {"loaded", "rejected", "error"}
    derived = backfilled_warehouse(staged, registry)
    stored = load.read_warehouse_table(spark, wh, "fact_flight")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, derived.fact.select(*stored.columns).collect()))
    for name in ["dim_date", "dim_airport", "dim_carrier", "dim_airframe"]:
        s = load.read_warehouse_table(spark, wh, name)
        d = getattr(derived, name).select(*s.columns)
        assert sorted(map(tuple, s.collect())) == sorted(map(tuple, d.collect())), name


def test_reports_over_stored_tables_match_the_derived_warehouse(spark, inputs):
    from contrail.operators import measures as M

    staged, registry = inputs
    wh = tempfile.mkdtemp(prefix="wh-")
    load.backfill_months(spark, staged, registry, wh, months_per_pass=48)
    stored = load.stored_warehouse(spark, wh)
    derived = backfilled_warehouse(staged, registry)
    a = M.on_time_arrival(M.flight_star(stored.fact, stored.dim_date, stored.dim_carrier, stored.dim_airport))
    b = M.on_time_arrival(M.flight_star(derived.fact, derived.dim_date, derived.carrier_members, derived.dim_airport))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_load_job_outputs(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="wh-")
    counts = load.monthly_load_job(spark, sf0001, 2003, 1, warehouse=wh)
    assert counts.columns == ["TableName", "RowsAfter", "FactOutcome"]
    rows = {r["TableName"]: (r["RowsAfter"], r["FactOutcome"]) for r in counts.collect()}
    assert set(rows) == {"fact_flight", "dim_date", "dim_airport", "dim_carrier", "dim_airframe"}
    assert rows["fact_flight"][1] == "loaded" and rows["fact_flight"][0] > 0
    again = load.fact_month_load_job(spark, sf0001, 2003, 1, warehouse=wh)
    assert again.columns == ["Outcome", "ErrorCode", "DuplicateKeys", "FactRows"]
    r = again.first()
    assert (r["Outcome"], r["ErrorCode"], r["DuplicateKeys"], r["FactRows"]) == ("skipped", None, None, rows["fact_flight"][0])


def test_fact_load_raises_when_it_rejects_a_month(spark, inputs, tmp_path):
    staged, registry = inputs
    month = staged.where(F.col("SourceFile").startswith("otp_2003_03"))
    long_tail = month.withColumn("Tail_Number", F.lit("N1234567890"))  # made-up defect: too long for its column
    for name, rows in (("repeated", month.unionByName(month)), ("long", long_tail)):
        rows.write.parquet(str(tmp_path / name / "ontime_rows.parquet"))
        registry.write.parquet(str(tmp_path / name / "carrier_registry.parquet"))
        wh = str(tmp_path / name / "warehouse")
        with pytest.raises(LoadError, match="rejected") as err:
            load.fact_month_load_job(spark, str(tmp_path / name), 2003, 3, warehouse=wh)
        assert err.value.code is None and err.value.outcome["FlightMonth"] == 200303
        assert (err.value.outcome["DuplicateKeys"] > 0) == (name == "repeated") and load.stored_months(spark, wh) == []


def test_a_batch_without_dates_adds_no_carriers(spark, inputs, tmp_path):
    staged, registry = inputs
    undated = staged.where(F.col("SourceFile").startswith("otp_2003_03")).withColumn("FlightDate", F.lit("soon"))
    with pytest.raises(LoadError) as err:
        load.load_month(spark, undated, registry, str(tmp_path), 2003, 3)
    assert err.value.code == 50002 and load.read_warehouse_table(spark, str(tmp_path), "dim_carrier").count() == 0


def test_rejected_months_are_repaired_and_others_left_alone(spark, inputs, tmp_path):
    staged, registry = inputs
    march, april = (staged.where(F.col("SourceFile").startswith(f"otp_2003_{m}")) for m in ("03", "04"))
    # made-up defects: every row of March twice, and five flights once more with another destination
    clean = march.dropDuplicates(["FlightDate", "DOT_ID_Reporting_Airline", "Flight_Number_Reporting_Airline", "OriginAirportID", "CRSDepTime"])
    other = clean.where("FlightDate like '2003-03-%' and DestAirportID is not null").orderBy("FlightDate", "CRSDepTime", "OriginAirportID").limit(5)
    rows = clean.unionByName(clean).unionByName(other.withColumn("DestAirportID", F.lit("99999"))).unionByName(april)
    rows.write.parquet(str(tmp_path / "ontime_rows.parquet"))
    registry.write.parquet(str(tmp_path / "carrier_registry.parquet"))
    rows, wh = read_table(spark, str(tmp_path), "ontime_rows"), str(tmp_path / "warehouse")
    outcomes = {r.FlightMonth: r.Outcome for r in load.backfill_months(spark, rows, registry, wh).collect()}
    assert outcomes[200303] == "rejected"
    before = [r for r in fact_rows(spark, wh) if r[-1] == 200304]

    first = repair_job(spark, str(tmp_path), wh).collect()
    (march_row,) = [r for r in first if r.FlightMonth == 200303]
    assert march_row.BatchRows == march_row.RepeatsRemoved + march_row.Quarantined + march_row.FactRows
    assert march_row.Quarantined >= 10 and march_row.FactRows > 0
    after, aside = fact_rows(spark, wh), spark.read.parquet(wh + "/month_quarantine")
    assert len([r for r in after if r[-1] == 200303]) == march_row.FactRows == len({r[0] for r in after if r[-1] == 200303})
    assert outcomes.get(200304) != "loaded" or [r for r in after if r[-1] == 200304] == before
    held = sorted(map(str, aside.collect()))
    assert aside.where("FailedRule = 'repeated key'").count() >= 10
    assert sorted(map(tuple, repair_job(spark, str(tmp_path), wh).collect())) == sorted(map(tuple, first))
    assert fact_rows(spark, wh) == after and sorted(map(str, spark.read.parquet(wh + "/month_quarantine").collect())) == held

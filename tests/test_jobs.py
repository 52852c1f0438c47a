"""Jobs whose result SQL cannot state exactly: bounds, idempotence, restarts and round trips."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from contrail.operators import measures as M
from contrail.operators.profiling import approx_distinct_profile
from contrail.operators.quality import wheel_time_quarantine
from contrail.operators.fact import fact_flight_build
from contrail.plans import load
from contrail.plans.migration import migrate_time_columns
from contrail.plans.revisions import upsert_revisions
from contrail.schemas import CLOCK_COLUMNS, FACT_COLUMNS
from contrail.sources.tables import read_table


def test_approx_quartiles_stay_within_the_rank_bound(spark):
    rows = [(a, float(v)) for a in range(3) for v in ([x % 97 - 20 for x in range(a * 500 + 7)])]
    star = spark.createDataFrame([(a, int(v), False) for a, v in rows], "OriginAirportID int, ArrDelay smallint, Cancelled boolean")
    got = {r["OriginAirportID"]: r for r in M.approx_delay_quartiles(star).collect()}
    for a in range(3):
        values = sorted(v for b, v in rows if b == a)
        n = len(values)
        g = got[a]
        assert g["Values"] == n and g["MinDelay"] == values[0] and g["MaxDelay"] == values[-1]
        for p, name in ((0.25, "Q1"), (0.5, "Median"), (0.75, "Q3")):
            lo = min(max(math.floor(p * n - 0.01 * n), 1), n)
            hi = min(max(math.ceil(p * n + 0.01 * n + 1), 1), n)
            assert values[lo - 1] <= g[name] <= values[hi - 1]


def test_approx_distinct_profile_accuracy(spark, sf001):
    staged = read_table(spark, sf001, "ontime_rows")
    got = {r["ColumnName"]: r for r in approx_distinct_profile(staged).collect()}
    assert len(got) == len(staged.columns)
    exact = staged.agg(*[F.count_distinct(c).alias(c) for c in staged.columns]).first().asDict()
    nulls = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in staged.columns]).first().asDict()
    for c in staged.columns:
        assert got[c]["NullRows"] == nulls[c]
        if exact[c] <= 100:
            assert got[c]["ApproxDistinct"] == exact[c], c
        else:
            assert abs(got[c]["ApproxDistinct"] - exact[c]) <= 0.05 * exact[c], c


def test_wheel_time_quarantine_reasons_and_ids(spark):
    fact = spark.createDataFrame(
        [(1, "2400", "1260", None, None), (2, "0930", "2400", 570, None), (3, "abc", "1015", None, 615), (4, "0930", "1000", 570, 600),
         (5, None, "99", None, None)],
        "FlightKey long, WheelsOff string, WheelsOn string, WheelsOffTime int, WheelsOnTime int")
    for c in FACT_COLUMNS:
        if c not in fact.columns:
            fact = fact.withColumn(c, F.lit(None).cast("string"))
    out = wheel_time_quarantine(fact, dt.datetime(2007, 4, 1), start_id=11).collect()
    got = {r["FlightKey"]: r["FailedRule"] for r in out}
    assert got == {1: "unparseable WheelsOff and WheelsOn", 2: "unparseable WheelsOn", 3: "unparseable WheelsOff",
                   5: "unparseable WheelsOn"}
    assert sorted(r["QuarantineID"] for r in out) == [11, 12, 13, 14]


def test_upsert_applies_once(spark, sf0001):
    staged, registry = read_table(spark, sf0001, "ontime_rows"), read_table(spark, sf0001, "carrier_registry")
    revisions = read_table(spark, sf0001, "ontime_revisions")
    wh = tempfile.mkdtemp(prefix="upsert-")
    load.load_months(spark, staged, registry, wh)
    first = {r["FlightKey"]: r["Action"] for r in upsert_revisions(spark, revisions, registry, wh).collect()}
    assert set(first.values()) <= {"updated", "unchanged", "inserted", "conflict"}
    fact = load.read_warehouse_table(spark, wh, "fact_flight")
    assert fact.count() == fact.select("FlightKey").distinct().count()
    second = {r["FlightKey"]: r["Action"] for r in upsert_revisions(spark, revisions, registry, wh).collect()}
    assert set(second) == set(first)
    assert all(second[k] == ("conflict" if first[k] == "conflict" else "unchanged") for k in first)


def test_time_column_migration_ends_with_the_typed_fact(spark, sf0001):
    fact = fact_flight_build(read_table(spark, sf0001, "ontime_rows"), keep=list(CLOCK_COLUMNS.values()))
    cols = [F.col(CLOCK_COLUMNS[c]) if c in CLOCK_COLUMNS else F.col(c) for c in FACT_COLUMNS]
    table = tempfile.mkdtemp(prefix="migrate-") + "/fact"
    fact.select(*cols).write.partitionBy("FlightMonth").parquet(table)
    quarantine = tempfile.mkdtemp(prefix="bad-") + "/bad_rows"
    audit = {r["TextColumn"]: r for r in migrate_time_columns(spark, table, quarantine, dt.datetime(2007, 4, 1)).collect()}
    assert set(audit) == set(CLOCK_COLUMNS.values())
    stored = spark.read.parquet(table).select(*FACT_COLUMNS)
    expected = fact.select(*FACT_COLUMNS)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, expected.collect()))
    failed_wheels = audit["WheelsOff"]["Failed"] + audit["WheelsOn"]["Failed"]
    assert spark.read.parquet(quarantine).count() <= failed_wheels

"""Column-wise cleaning operators, the generic KPI card, the period load and the batch check."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.operators import cleaning as C
from contrail.operators.dimensions import LoadError
from contrail.operators.measures import kpi_card
from contrail.operators.quality import check_batch
from contrail.plans.load import load_period


def test_cleaning_operators(spark):
    df = spark.createDataFrame([("2004-02-30", "12", "-5.00", "1.00", "0930", "unknow ", "New York, NY")],
                               "d string, i string, m string, f string, t string, tail string, city string")
    out = C.cast_lenient(df, {"d": "date", "i": "int"})
    out = C.cast_measures(out, ["m"], ["f"])
    out = C.parse_hhmm(out, {"minutes": "t"})
    out = C.null_sentinels(out, ["tail"], ["UNKNOW"])
    out = C.strip_suffix(out, "city")
    r = out.first()
    assert (r["d"], r["i"], r["m"], r["f"], r["minutes"], r["tail"], r["city"]) == (None, 12, -5, True, 570, None, "New York")


def test_key_fanout(spark):
    df = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (2, 20)], "k int, v int")
    got = {r["k"]: (r["Rows"], r["Distinctv"]) for r in C.key_fanout(df, "k", ["v"]).collect()}
    assert got == {1: (2, 2), 2: (2, 1)}


def test_generic_kpi_card(spark):
    star = spark.createDataFrame([(2003, 1, True), (2004, 1, True), (2004, 1, False)], "Yr smallint, Mnth smallint, Cancelled boolean")
    got = {(r["Yr"], r["Mnth"]): (r["CY"], r["PY"], r["YoY"]) for r in kpi_card(star, F.count(F.lit(1)), name="Flights").collect()}
    assert got == {(2003, 1): (1, None, None), (2004, 1): (2, 1, 1.0)}


def test_load_period_skips_then_forces(spark):
    target = tempfile.mkdtemp(prefix="period-") + "/t"
    a = spark.createDataFrame([(200401, 1), (200402, 2)], "FlightMonth int, v int")
    assert load_period(spark, a, target, 2004, 1) == "loaded"
    b = spark.createDataFrame([(200401, 9)], "FlightMonth int, v int")
    assert load_period(spark, b, target, 2004, 1) == "skipped"
    assert load_period(spark, b, target, 2004, 1, force=True) == "loaded"
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(9, 200401)]
    with pytest.raises(LoadError):
        load_period(spark, a, target, 2004, 3)


def test_check_batch_codes(spark):
    batch = spark.createDataFrame([("2004", "2004-01-31", "otp_2004_02")], "Year string, FlightDate string, SourceFile string")
    with pytest.raises(LoadError) as err:
        check_batch(batch, 2004, 2)
    assert err.value.code == 50001
    with pytest.raises(LoadError) as err:
        check_batch(batch.withColumn("FlightDate", F.lit("bad")), 2004, 2)
    assert err.value.code == 50002
    assert check_batch(batch, 2004, 1).first()["InMonthRows"] == 1

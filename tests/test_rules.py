"""Scalar rules on small hand-built rows, including dirty values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import as_count, as_flag, as_minutes, clock_minutes, flight_key, real_date, warehouse_tail
from contrail.functions.columns import clock_text


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_clock_minutes_edge_values(spark):
    df = one_col(spark, ["0000", "2359", "2400", "1260", "900", "930", "0960", "9999", "24:00", "", " 930", "0930"])
    got = dict(df.select("v", clock_minutes("v").alias("m")).collect())
    assert got == {"0000": 0, "2359": 1439, "2400": None, "1260": None, "900": None, "930": None, "0960": None,
                   "9999": None, "24:00": None, "": None, " 930": None, "0930": 570}


def test_all_valid_clock_texts_round_trip(spark):
    texts = [f"{h:02d}{m:02d}" for h in range(24) for m in range(60)]
    df = one_col(spark, texts).select("v", clock_minutes("v").alias("m"))
    back = df.select("v", F.format_string("%02d%02d", F.expr("m div 60"), F.expr("m % 60")).alias("b"))
    assert back.where(F.col("v") != F.col("b")).count() == 0
    assert df.where(F.col("m").isNull()).count() == 0


def test_clock_rendering(spark):
    df = spark.createDataFrame([(0,), (1439,), (None,)], "m int")
    assert [r[0] for r in df.select(clock_text("m")).collect()] == ["00:00:00", "23:59:00", None]


def test_measure_casting(spark):
    df = one_col(spark, ["-5.00", "15.70", "-7.50", "40000", "abc", "", " 12.00", "255.00", "256.00", "1.005"])
    got = {r["v"]: (r["m"], r["c"]) for r in df.select("v", as_minutes("v").alias("m"), as_count("v").alias("c")).collect()}
    assert got["-5.00"] == (-5, None)
    assert got["15.70"] == (15, 15)
    assert got["-7.50"] == (-7, None)
    assert got["40000"] == (None, None)
    assert got["abc"] == (None, None)
    assert got[""] == (None, None)
    assert got[" 12.00"] == (12, 12)
    assert got["255.00"] == (255, 255)
    assert got["256.00"] == (256, None)
    assert got["1.005"] == (1, 1)


def test_flags(spark):
    df = one_col(spark, ["1.00", "0.00", "10.00", "1", "true", None])
    got = dict(df.select("v", as_flag("v")).collect())
    assert got == {"1.00": True, "0.00": False, "10.00": None, "1": True, "true": None, None: None}


def test_tail_sentinels(spark):
    df = one_col(spark, ["UNKNOW", "unknow ", "", "   ", "N1ABCD", "n1abcd", "N1ABCD ", None])
    got = [r[0] for r in df.select(warehouse_tail("v")).collect()]
    assert got == [None, None, None, None, "N1ABCD", "n1abcd", "N1ABCD ", None]


def test_real_dates_only(spark):
    df = one_col(spark, ["2004-02-30", "2004/07/14", "2004-7-14", "2002", "2004-02-29", "2005-02-29", None])
    got = [r[0] for r in df.select(real_date("v")).collect()]
    assert got == [None, None, None, None, dt.date(2004, 2, 29), None, None]


def test_flight_key_example(spark):
    # The documented example key: 20040715|20117|4207|12345|905.
    df = spark.createDataFrame([("2004-07-15", "20117", "4207", "12345", "0905")],
                               "d string, c string, f string, o string, t string")
    df = df.withColumn("_date", real_date("d"))
    key = flight_key("_date", carrier="c", flight_number="f", origin="o", sched_dep="t")
    assert df.select(key).first()[0] == 7349467512563994420


def test_flight_key_skips_missing_parts(spark):
    df = spark.createDataFrame([("2004-07-15", None, "x1", "12345", "2400")], "d string, c string, f string, o string, t string")
    df = df.withColumn("_date", real_date("d"))
    from contrail.functions import flight_key_text

    text = flight_key_text("_date", carrier="c", flight_number="f", origin="o", sched_dep="t")
    assert df.select(text).first()[0] == "20040715|12345|2400"


def test_documented_sample_keys(spark):
    # Five published sample flights: carrier 19805, flight 1, origin 12478, departure 0900.
    expected = {
        "2002-03-01": 1678472184712123097,
        "2002-03-02": 6922442143256364039,
        "2002-03-03": 6769692954885338300,
        "2002-03-04": -5300830154724227395,
        "2002-03-05": 6574859763725030984,
    }
    df = spark.createDataFrame([(d, "19805", "1", "12478", "0900") for d in expected],
                               "d string, c string, f string, o string, t string").withColumn("_date", real_date("d"))
    key = flight_key("_date", carrier="c", flight_number="f", origin="o", sched_dep="t")
    got = {r["d"]: r["k"] for r in df.select("d", key.alias("k")).collect()}
    assert got == expected

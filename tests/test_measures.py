"""Report measures on small hand-built stars, with the documented examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from contrail.operators import measures as M
from contrail.operators import stats as S

STAR = ("FlightKey long, FlightDate date, CarrierID int, OriginAirportID int, DestAirportID int, TailNumber string, "
        "DepDelay smallint, ArrDelay smallint, Cancelled boolean, Diverted boolean, Yr smallint, Mnth smallint")


def star(spark, rows):
    return spark.createDataFrame(rows, STAR)


def test_on_time_band_is_two_sided_and_inclusive(spark):
    d = dt.date(2004, 1, 1)
    rows = [(i, d, 1, 10, 20, "N1", delay, None, False, False, 2004, 1) for i, delay in enumerate([-11, -10, 10, 11, None])]
    rows.append((9, d, 1, 10, 20, "N1", 0, None, True, False, 2004, 1))  # cancelled: not flown
    rows.append((10, d, 1, 10, 20, "N1", 0, None, None, False, 2004, 1))  # unknown flag: not flown
    out = M.on_time_departure(star(spark, rows)).first()
    assert (out["FlownFlights"], out["OnTimeFlights"], out["OnTimeShare"]) == (5, 2, 0.4)


def test_delay_distribution_example(spark):
    d = dt.date(2002, 3, 1)
    rows = [(i, d, 1, 12478, 12892, "N1", 0, v, False, False, 2002, 3) for i, v in enumerate([5, 3, -28, -11, 2])]
    rows.append((99, d, 1, 12478, 12892, "N1", 0, 400, True, False, 2002, 3))  # cancelled, left out
    out = M.delay_distribution(star(spark, rows)).first()
    assert [out[c] for c in ["Values", "MinDelay", "Q1", "Median", "Q3", "MaxDelay"]] == [5, -28.0, -11.0, 2.0, 3.0, 5.0]


def test_yoy_uses_the_same_month_a_year_earlier_only(spark):
    rows = []
    k = 0
    for (y, m, n) in [(2003, 1, 4), (2004, 1, 5), (2004, 2, 3), (2005, 3, 2)]:
        for _ in range(n):
            k += 1
            rows.append((k, dt.date(y, m, 1), 7, 1, 2, None, 0, 0, False, False, y, m))
    out = {(r["Yr"], r["Mnth"]): (r["FlightsPY"], r["YoYPct"]) for r in M.flights_yoy(star(spark, rows)).collect()}
    assert out[(2004, 1)] == (4, 0.25)
    assert out[(2004, 2)] == (None, None)
    assert out[(2005, 3)] == (None, None)


def test_all_carriers_benchmark_ignores_carrier_filter(spark):
    d = dt.date(2004, 1, 1)
    rows = [(1, d, 1, 1, 2, None, 0, 0, True, False, 2004, 1), (2, d, 2, 1, 2, None, 0, 0, True, False, 2004, 1),
            (3, d, 2, 1, 2, None, 0, 0, True, False, 2004, 1), (4, d, 3, 1, 2, None, 0, 0, False, False, 2004, 1)]
    out = M.all_carriers_cancelled(star(spark, rows), carriers=[1, 3]).collect()
    got = {r["CarrierID"]: (r["CancelledFlights"], r["AllCarriersCancelled"], r["CarrierShare"]) for r in out}
    assert got == {1: (1, 3, 1 / 3), 3: (0, 3, 0.0)}


def test_airframe_stats_example(spark):
    fact = spark.createDataFrame(
        [("N352AA", dt.date(2002, 3, 4), 346, 2475, False), ("N352AA", dt.date(2002, 3, 5), 372, 2475, False),
         ("N352AA", dt.date(2002, 3, 6), None, 2475, True), ("N399AA", dt.date(2002, 3, 1), 372, 2475, False),
         ("N399AA", dt.date(2002, 3, 3), 339, 2475, False), ("N1", dt.date(2002, 3, 3), None, 100, False)],
        "TailNumber string, FlightDate date, ActualElapsedTime smallint, Distance smallint, Cancelled boolean")
    got = {r["TailNumber"]: r for r in S.airframe_stats(fact).collect()}
    a = got["N352AA"]
    assert (a["TotalFlights"], a["TotalBlockMinutes"], a["TotalDistance"], a["AvgBlockMinutesPerCycle"]) == (2, 718, 4950, Decimal("359.00"))
    assert got["N399AA"]["AvgBlockMinutesPerCycle"] == Decimal("355.50")
    assert got["N1"]["AvgBlockMinutesPerCycle"] is None and got["N1"]["TotalBlockMinutes"] is None


def test_carrier_fleet_example(spark):
    fact = spark.createDataFrame([(1, "N4K2AB"), (1, "N1ZZ7C"), (1, "N3QW5D"), (1, "N1ZZ7C"), (1, None), (2, None)],
                                 "CarrierID int, TailNumber string")
    got = S.carrier_fleet(fact).collect()
    assert [(r["CarrierID"], r["TailNumbers"], r["TotalAirframes"]) for r in got] == [(1, "N1ZZ7C, N3QW5D, N4K2AB", 3)]


def test_update_from_overwrites_with_nulls_and_keeps_unmatched(spark):
    dim = spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int")
    stats = spark.createDataFrame([("A", None)], "k string, v int")
    got = dict(S.update_from(dim, stats, ["k"]).collect())
    assert got == {"A": None, "B": 2}

"""Strict loads, the refreshed report, fact differences, airport versions, key search, rolling years and forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contrail.operators.dimensions import LoadError
from contrail.operators.forecast import late_arrival_forecast
from contrail.operators.key_search import clashing_rows, minimal_keys
from contrail.operators.versions import fact_version_diff, flight_airport_history
from contrail.plans import reports
from contrail.plans.load import read_warehouse_table, table_path, write_warehouse
from contrail.plans.report_refresh import build_report, monthly_report, refresh_report
from contrail.plans.revisions import winning_revisions
from contrail.plans.rolling import SUMMARY, add_summaries, rolling_years
from contrail.plans.strict import load_strict_month, load_strict_months
from contrail.schemas import FACT_COLUMNS, FACT_SCHEMA, STAGED_COLUMNS
from contrail.sources.tables import read_or_empty, read_table


def staged(spark, rows, more=""):
    """Staged rows from dictionaries; columns that one leaves out are NULL."""
    columns = list(dict.fromkeys([*STAGED_COLUMNS, "SourceFile"]))
    schema = ", ".join(f"`{c}` string" for c in columns) + more
    names = columns + [m.split()[0] for m in more.split(", ") if m]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def facts(spark, rows):
    """Fact rows from dictionaries."""
    return spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def stored_files(path, month):
    return sorted((p.name, p.stat().st_mtime_ns) for p in Path(path, f"FlightMonth={month}").glob("part-*"))


# ---------------------------------------------------------------- strict loads


def leg(month, **values):
    return {"Year": "2004", "FlightDate": f"2004-{month:02d}-03", "DOT_ID_Reporting_Airline": "7", "ArrDelay": "-5.00",
            "Cancelled": "0.00", "CRSDepTime": "0730", "SourceFile": f"otp_2004_{month:02d}.csv"} | values


def test_strict_load_stores_whole_months_or_nothing(spark, tmp_path):
    footer = {"Year": "2 rows selected", "SourceFile": "otp_2004_01.csv"}
    rows = [
        leg(1), leg(1), leg(1, FlightDate="2003-12-31"), footer, {"Year": "Year", "ArrDelay": "ArrDelay", "SourceFile": "otp_2004_01.csv"},
        {"SourceFile": "otp_2004_01.csv"}, leg(2), leg(2, ArrDelay="abc", CRSDepTime="2400"), leg(2, Tail_Number="N1234567890"), leg(3, ArrDelay=None),
    ]
    target = str(tmp_path / "strict")
    for _ in range(2):
        found = {r.FileMonth: (r.Outcome, r.RowsRead, r.FailedRows, r.StoredRows) for r in load_strict_months(spark, staged(spark, rows), target).collect()}
        assert found == {200401: ("loaded", 4, 0, 4), 200402: ("failed", 3, 2, 0), 200403: ("loaded", 1, 0, 1)}
        stored = spark.read.parquet(target)
        assert Counter(r.FileMonth for r in stored.collect()) == {200401: 4, 200403: 1}
        assert stored.where("ArrDelay = -5 and CRSDepTime = 450 and not Cancelled").count() == 3
    with pytest.raises(LoadError, match="ArrDelay, CRSDepTime, Tail_Number|ArrDelay.*CRSDepTime.*Tail_Number"):
        load_strict_month(spark, staged(spark, rows), target, 2004, 2)
    with pytest.raises(LoadError):
        load_strict_month(spark, staged(spark, rows), target, 2004, 5)
    assert load_strict_month(spark, staged(spark, rows), target, 2004, 3).count() == 1
    assert load_strict_months(spark, staged(spark, []), target).count() == 0


# ---------------------------------------------------------------- restatements and the stored report


def test_the_latest_restatement_wins(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(120):
        rows.append({
            "Year": "2004", "FlightDate": "2004-01-05", "DOT_ID_Reporting_Airline": "7", "Flight_Number_Reporting_Airline": str(rng.randint(1, 15)),
            "OriginAirportID": "10", "CRSDepTime": "0700", "ArrDelay": f"{rng.randint(0, 3)}.00", "SourceFile": f"r{rng.randint(0, 1)}",
            "ReleasedAt": dt.datetime(2004, 3, rng.randint(1, 4)),
        })
    top = defaultdict(set)
    for r in rows:
        flight, rank = int(r["Flight_Number_Reporting_Airline"]), (r["ReleasedAt"], r["SourceFile"])
        if not top[flight] or rank > max(top[flight])[0]:
            top[flight] = {(rank, r["ArrDelay"])}
        elif rank == max(top[flight])[0]:
            top[flight].add((rank, r["ArrDelay"]))
    got = winning_revisions(staged(spark, rows, ", ReleasedAt timestamp")).collect()
    assert {r.FlightNumber for r in got if r.IsConflict} == {f for f, t in top.items() if len(t) > 1} != set()
    assert {r.FlightNumber: r.ArrDelay for r in got if not r.IsConflict} == {f: int(float(min(t)[1])) for f, t in top.items() if len(t) == 1}


def test_report_counts_only_changed_months_again(spark, sf0001, tmp_path):
    wh = str(tmp_path / "warehouse")
    write_warehouse(spark, reports.loaded_warehouse(spark, sf0001), wh)
    build_report(spark, wh)
    report, registry = table_path(wh, "monthly_report"), read_table(spark, sf0001, "carrier_registry")
    revisions = read_table(spark, sf0001, "ontime_revisions").where("ReleasedAt >= timestamp'2006-12-01'")
    months = [r.FlightMonth for r in read_warehouse_table(spark, wh, "fact_flight").select("FlightMonth").distinct().collect()]
    before = {m: stored_files(report, m) for m in months}

    def counts(rows):
        return Counter(tuple(r)[:6] for r in rows)

    first = refresh_report(spark, revisions, registry, wh).collect()
    fresh = monthly_report(read_warehouse_table(spark, wh, "fact_flight"))
    assert counts(first) == counts(fresh.collect())
    refreshed = {r.FlightMonth for r in first if r.Refreshed}
    assert refreshed and refreshed < set(months)
    assert all((stored_files(report, m) == before[m]) == (m not in refreshed) for m in months)
    again = refresh_report(spark, revisions, registry, wh).collect()
    assert counts(again) == counts(first) and not any(r.Refreshed for r in again)

    # a run that stopped between the fact and the report leaves its months noted
    spark.createDataFrame([(months[0],)], "FlightMonth int").write.mode("overwrite").parquet(table_path(wh, "report_due"))
    resumed = refresh_report(spark, revisions.limit(0), registry, wh).collect()
    assert {r.FlightMonth for r in resumed if r.Refreshed} == {months[0]} and counts(resumed) == counts(first)


# ---------------------------------------------------------------- versions


def difference_by_hand(old, new):
    old, new = Counter(old), Counter(new)
    gone, come = defaultdict(list), defaultdict(list)
    for rows, out in ((old - new, gone), (new - old, come)):
        for row in rows.elements():
            out[row[0]].append(row)
    out = Counter()
    for key in gone.keys() | come.keys():
        if len(gone[key]) == len(come[key]) == 1:
            names = [c for c, a, b in zip(FACT_COLUMNS, gone[key][0], come[key][0]) if a != b]
            out[key, come[key][0][-1], "changed", ", ".join(names)] += 1
        else:
            out.update((key, r[-1], "removed", None) for r in gone[key])
            out.update((key, r[-1], "added", None) for r in come[key])
    return out


def test_fact_differences_equal_a_multiset_difference(spark):
    rng = random.Random(2)

    def version():
        rows = []
        for _ in range(300):
            key = rng.randint(1, 120)
            rows.append({"FlightKey": key, "FlightMonth": 200401 + key % 3, "ArrDelay": rng.choice([None, 0, 1]), "TailNumber": rng.choice(["N1", "n1", None])})
        return facts(spark, rows)

    old, new = version(), version()
    rows = [[tuple(r) for r in v.collect()] for v in (old, new)]
    assert Counter(tuple(r) for r in fact_version_diff(old, new).collect()) == difference_by_hand(*rows)
    swapped = Counter(r.Change for r in fact_version_diff(new, old).collect())
    straight = Counter(r.Change for r in fact_version_diff(old, new).collect())
    assert (swapped["added"], swapped["removed"]) == (straight["removed"], straight["added"])
    assert fact_version_diff(old, old.repartition(5)).count() == 0
    assert fact_version_diff(old.limit(0), old).count() == 300


def test_a_stored_version_may_be_empty(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for path, rows in zip(paths, ([], [{"FlightKey": 1, "FlightMonth": 200401}])):
        facts(spark, rows).write.partitionBy("FlightMonth").parquet(path)
    found = reports.fact_version_diff_report(spark, "", *paths).collect()
    assert [tuple(r) for r in found] == [(1, 200401, "added", None)]


def test_flights_get_the_airport_version_of_their_day(spark):
    day = dt.date(2004, 1, 1)
    versions = []
    for airport in (1, 2, 3):
        for no, start in enumerate((5, 12, 20)[:airport], 1):
            end = day + dt.timedelta((12, 20, 99)[no - 1] - 1) if no < airport else None
            versions.append((airport, no, f"A{airport}{no}", None if no == 2 else f"City {no}", 0, day + dt.timedelta(start), end, end is None))
    table = spark.createDataFrame(versions, "AirportID int, VersionNo int, IATA string, CityName string, AirportSeqID int, ValidFrom date, ValidTo date, IsCurrent boolean")
    rows = [{"FlightKey": k, "FlightDate": day + dt.timedelta(k % 30), "OriginAirportID": (1, 2, 3, 4, None)[k % 5], "DestAirportID": 3} for k in range(300)]

    def valid(airport, date):
        fits = [v for v in versions if v[0] == airport and v[5] <= date and (v[6] is None or date <= v[6])]
        return fits[0][1:4] if fits else (None, None, None)

    expected = Counter(
        (r["FlightKey"], r["FlightDate"], r["OriginAirportID"], *valid(r["OriginAirportID"], r["FlightDate"]), 3, *valid(3, r["FlightDate"])) for r in rows
    )
    joined = flight_airport_history(facts(spark, rows), table)
    assert Counter(tuple(r) for r in joined.collect()) == expected
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()


# ---------------------------------------------------------------- keys, rolling years, forecasts


def test_minimal_keys_equal_brute_force(spark):
    rng = random.Random(3)
    columns = ["a", "b", "c", "d", "e"]
    for width in (3, 40):
        rows = list({tuple(rng.choice([None, *map(str, range(width))]) for _ in columns) for _ in range(400)})

        def clashing(chosen):
            counts = Counter(tuple(r[columns.index(c)] for c in chosen) for r in rows)
            return sum(n for n in counts.values() if n > 1)

        keys = {}
        for size in range(1, 6):
            for s in combinations(columns, size):
                if clashing(s) <= 0.02 * len(rows) and not any(set(k) < set(s) for k in keys):
                    keys[s] = clashing(s)
        got = minimal_keys(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), columns, 0.02).collect()
        assert {tuple(r.KeyColumns.split(", ")): r.ClashingRows for r in got} == keys != {}
    one = spark.createDataFrame([("x",)] * 5, "a string")
    assert minimal_keys(one, ["a"]).count() == 0 == minimal_keys(one.limit(0), ["a"]).count()


def test_sets_that_share_a_column_are_counted_in_one_shuffle_of_the_rows(spark):
    """A shuffle for each set of columns would write the rows as often as there are sets."""
    rows = spark.createDataFrame([("x", None, "1"), ("x", None, "2"), ("y", "1", None), ("y", None, "1")], "a string, b string, c string")
    sets = [("a",), ("a", "b"), ("a", "c"), ("a", "b", "c")]
    counts = clashing_rows(rows, sets, {"a": 2, "b": 1, "c": 2}, 4)
    assert {sets[r["_set"]]: r["_n"] for r in counts.collect()} == {("a",): 4, ("a", "b"): 2}
    plan = counts._jdf.queryExecution().sparkPlan().toString(), counts._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan[0]
    assert plan[1].split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(") == 2  # the rows, and the sums of each set


def test_rolling_years_from_monthly_summaries(spark, sf001, tmp_path):
    fact, path = reports.loaded_fact(spark, sf001), str(tmp_path / "summaries")
    months = sorted(r.FlightMonth for r in fact.select("FlightMonth").distinct().collect())
    add_summaries(spark, fact.where(F.col("FlightMonth") < months[-1]), path)
    before = {m: stored_files(path, m) for m in months[:-1]}
    add_summaries(spark, fact, path)
    assert all(stored_files(path, m) == files for m, files in before.items()) and stored_files(path, months[-1])

    flights = defaultdict(list)
    for r in fact.where("Cancelled = false and ArrDelay is not null").select("OriginAirportID", "FlightMonth", "ArrDelay", "TailNumber").collect():
        flights[r.OriginAirportID, r.FlightMonth // 100 * 12 + r.FlightMonth % 100].append((r.ArrDelay, r.TailNumber))
    expected = {}
    for end in months:
        for airport in {a for a, _ in flights}:
            window = [f for back in range(12) for f in flights.get((airport, end // 100 * 12 + end % 100 - back), [])]
            if window:
                expected[airport, end] = window
    got = {(r.OriginAirportID, r.EndMonth): r for r in rolling_years(read_or_empty(spark, path, SUMMARY)).collect()}
    assert got.keys() == expected.keys()
    for key, window in expected.items():
        delays, n = sorted(d for d, _ in window), len(window)
        assert got[key].Values == n
        for p, value in ((0.5, got[key].MedianDelay), (0.9, got[key].P90Delay)):
            low, high = (min(max(rank, 1), n) for rank in (math.floor(p * n - 0.02 * n), math.ceil(p * n + 0.02 * n + 1)))
            assert delays[low - 1] <= value <= delays[high - 1]
        tails = len({t for _, t in window if t is not None})
        assert abs(got[key].ActiveTails - tails) <= 0.05 * tails + 1


def test_forecast_beats_the_mean_and_looks_only_back(spark):
    rng, split = random.Random(4), dt.date(2006, 1, 1)
    rows = []
    for k in range(12_000):
        hour, carrier = rng.randint(5, 22), rng.choice([1, 2, 3])
        late = rng.random() < 0.1 + 0.03 * (hour - 5) + 0.1 * (carrier == 3)
        rows.append({
            "FlightKey": k, "FlightDate": dt.date(2004, 1, 1) + dt.timedelta(rng.randint(0, 1090)), "SchedDepTime": hour * 60, "CarrierID": carrier,
            "ArrDelay": 30 if late else 0, "Cancelled": k % 50 == 0, "TailNumber": f"N{k % 400}",
        })
    rows += [{"FlightKey": -1, "FlightDate": split, "CarrierID": 99, "TailNumber": "new"}, {"FlightKey": -2, "FlightDate": split, "Cancelled": True}]
    flights = facts(spark, rows)
    got = {r.FlightKey: r for r in late_arrival_forecast(flights, split).collect()}
    assert got.keys() == {r["FlightKey"] for r in rows if r["FlightDate"] >= split}
    assert all(0 <= r.LateChance <= 1 for r in got.values()) and got[-1].Late is None
    history = [r["ArrDelay"] > 10 for r in rows if r["FlightDate"] < split and not r["Cancelled"]]
    known = [r for r in got.values() if r.Late is not None]
    mean = sum(history) / len(history)
    assert sum((r.LateChance - r.Late) ** 2 for r in known) < 0.97 * sum((mean - r.Late) ** 2 for r in known)
    later = flights.withColumn("ArrDelay", F.when(F.col("FlightDate") >= F.lit(split), 500).otherwise(F.col("ArrDelay")).cast("short"))
    assert all(abs(r.LateChance - got[r.FlightKey].LateChance) < 1e-9 for r in late_arrival_forecast(later, split).collect())
    assert late_arrival_forecast(flights, dt.date(2000, 1, 1)).select("LateChance").distinct().collect() == [(0.5,)]

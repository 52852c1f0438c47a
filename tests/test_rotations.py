"""Rotation operators against brute force on hand-built legs, with a very busy tail."""

from __future__ import annotations

import datetime as dt
import random

from contrail.operators import rotations as R

FACT = ("FlightKey long, TailNumber string, FlightDate date, SchedDepTime int, SchedArrTime int, OriginAirportID int, "
        "DestAirportID int, Cancelled boolean, CarrierID int, ArrDelay smallint, DepDelay smallint, "
        "CarrierDelay smallint, WeatherDelay smallint, NASDelay smallint, SecurityDelay smallint, LateAircraftDelay smallint")


def legs(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        tail = "HOT" if k % 3 else rnd.choice(["T1", "T2", None])  # one tail holds two thirds of the legs
        day = dt.date(2004, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        dep = rnd.choice([None, rnd.randint(0, 1439)])
        lad = rnd.choice([None, 0, rnd.randint(1, 60)])
        rows.append((k, tail, day, dep, rnd.randint(0, 1439), rnd.randint(1, 4), rnd.randint(1, 4),
                     rnd.random() < 0.1, 1, rnd.randint(-20, 90), rnd.randint(-10, 60), 0, 0, 0, 0, lad))
    return rows


def ordered(rows):
    flown = [r for r in rows if r[1] is not None and r[7] is False]
    by_tail = {}
    for r in flown:
        by_tail.setdefault(r[1], []).append(r)
    for t in by_tail:
        by_tail[t].sort(key=lambda r: (r[2], -1 if r[3] is None else r[3], r[0]))
    return by_tail


def test_next_leg_matches_brute_force(spark):
    rows = legs()
    out = {r["FlightKey"]: (r["NextOrigin"], r["NextSchedDep"], r["NextDate"]) for r in
           R.next_leg(spark.createDataFrame(rows, FACT)).collect()}
    expected = {}
    for seq in ordered(rows).values():
        for a, b in zip(seq, seq[1:] + [None]):
            expected[a[0]] = (b[5], b[3], b[2]) if b else (None, None, None)
    assert out == expected


def test_continuous_hops_law(spark):
    rows = legs(11)
    got = {r["TailNumber"]: r for r in R.continuous_hops(spark.createDataFrame(rows, FACT)).collect()}
    for tail, seq in ordered(rows).items():
        chains, run, best = 0, 0, 0
        for i, r in enumerate(seq):
            if i == 0 or r[5] != seq[i - 1][6]:
                chains += 1
                run = 0
            run += 1
            best = max(best, run)
        g = got[tail]
        assert (g["Legs"], g["Chains"], g["MaxContinuousHops"]) == (len(seq), chains, best)
        assert float(g["AvgContinuousHops"]) == round(len(seq) / chains + 1e-12, 2)


def test_delay_chain_roots_match_a_walk_back(spark):
    rows = legs(5)
    got = {r["FlightKey"]: (r["RootFlightKey"], r["Depth"]) for r in R.delay_chain_roots(spark.createDataFrame(rows, FACT)).collect()}
    expected = {}
    for seq in ordered(rows).values():
        for i, r in enumerate(seq):
            if r[15] is not None and r[15] > 0:
                j = i
                while j > 0:
                    j -= 1
                    if seq[j][15] is None or seq[j][15] <= 0:
                        break
                expected[r[0]] = (seq[j][0], i - j)
    assert got == expected


def test_overnight_turnaround_is_overstated_by_a_day(spark):
    d = dt.date(2004, 1, 10)
    rows = [(1, "N1", d, 23 * 60, 60, 1, 2, False, 1, 0, 0, 0, 0, 0, 0, None),
            (2, "N1", d + dt.timedelta(days=1), 6 * 60, 8 * 60, 2, 3, False, 1, 0, 0, 0, 0, 0, 0, None)]
    out = R.turnarounds(R.next_leg(spark.createDataFrame(rows, FACT))).collect()
    assert [(r["FlightKey"], r["TurnMinutes"]) for r in out] == [(1, 1740)]


def test_buffers_save_what_a_walk_along_the_rotation_saves(spark):
    rows = legs(n=600)
    day = dt.date(2010, 1, 1)  # a made-up connected rotation whose savings are known
    rows += [(9000 + k, "KNOWN", day, 60 * k, 0, 1, 1, False, 77, 0, 0, 0, 0, 0, 0, lad) for k, lad in enumerate((25, 40, 12, 0, 30))]
    expected = {}
    for buffer in (5, 10, 15, 20, 30):
        for tail in ordered(rows).values():
            saved, landed = 0, None
            for r in tail:
                inherited = max(r[15] or 0, 0)
                saved = min(inherited, buffer + (saved if landed == r[5] else 0))
                landed = r[6]
                total = expected.setdefault((buffer, r[8], r[2].year), [0, 0, 0])
                for k, value in enumerate((1, inherited, saved)):
                    total[k] += value
    got = {(r.Buffer, r.CarrierID, r.Yr): [r.Legs, r.InheritedMinutes, r.SavedMinutes] for r in R.buffer_what_if(spark.createDataFrame(rows, FACT)).collect()}
    assert got == expected and got[10, 77, 2010] == [5, 107, 52]

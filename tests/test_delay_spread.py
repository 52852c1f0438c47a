"""Delays that spread through airports, against brute force on a small network."""

from __future__ import annotations

import datetime as dt
import random

from contrail.operators.network import network_delay_spread
from contrail.schemas import FACT_COLUMNS, FACT_SCHEMA


def test_exposed_departures_equal_brute_force(spark):
    rng, rows = random.Random(5), []
    for k in range(500):
        rows.append({
            "FlightKey": k, "FlightDate": dt.date(2004, 1, 1) + dt.timedelta(rng.randint(0, 3)), "TailNumber": rng.choice(["N1", "N2", "N3", "N4"]),
            "OriginAirportID": rng.randint(1, 3), "DestAirportID": rng.randint(1, 3), "SchedDepTime": rng.randint(0, 1439), "SchedArrTime": rng.randint(0, 1439),
            "DepDelay": rng.randint(-5, 40), "ArrDelay": rng.choice([-10, 0, 29, 30, 90]), "Cancelled": k % 20 == 0,
        })
    rows += [dict(rows[1], FlightKey=900 + n, **gap) for n, gap in enumerate([{"TailNumber": None}, {"ArrDelay": None}, {"SchedDepTime": None}])]

    legs = []
    for r in rows:
        if not r["Cancelled"] and all(r[c] is not None for c in ("TailNumber", "ArrDelay", "SchedDepTime")):
            start = r["FlightDate"].toordinal() * 1440
            lands = start + r["SchedArrTime"] + 1440 * (r["SchedArrTime"] < r["SchedDepTime"]) + r["ArrDelay"]
            legs.append((r, start + r["SchedDepTime"], lands))
    expected, seeds = {}, {r["FlightKey"] for r, _, _ in legs if r["ArrDelay"] >= 30}
    for hop in (1, 2, 3):
        exposed = {
            r["FlightKey"] for r, left, _ in legs
            if any(s["FlightKey"] in seeds and s["DestAirportID"] == r["OriginAirportID"] and s["TailNumber"] != r["TailNumber"] and left - 60 <= lands < left
                   for s, _, lands in legs)
        }
        for side in (True, False):
            delays = [r["DepDelay"] for r, _, _ in legs if (r["FlightKey"] in exposed) == side]
            expected[hop, side] = (len(delays), round(sum(delays) / len(delays), 9), round(sum(d >= 15 for d in delays) / len(delays), 9))
        seeds = {r["FlightKey"] for r, _, _ in legs if r["FlightKey"] in exposed and r["ArrDelay"] >= 30}

    fact = spark.createDataFrame([tuple(r.get(c) for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)
    got = {(r.Hop, r.Exposed): (r.Departures, round(r.MeanDepDelay, 9), round(r.LateShare, 9)) for r in network_delay_spread(fact).collect()}
    assert got == expected
    assert network_delay_spread(fact.limit(0)).count() == 0

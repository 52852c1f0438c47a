"""Tight turns found while monthly files stream in, against brute force over all legs at once."""

from __future__ import annotations

import datetime as dt
import random

from contrail.schemas import STAGED_COLUMNS
from contrail.streaming.turns import run_tight_turns

SOURCE = [c for c in STAGED_COLUMNS if c != "SourceFile"]


def line(leg):
    return ",".join("" if leg.get(c) is None else str(leg[c]) for c in SOURCE) + ","


def clock(minutes):
    return f"{minutes // 60:02d}{minutes % 60:02d}"


def test_stream_equals_one_batch_over_all_legs(spark, tmp_path):
    rng, legs = random.Random(6), []  # made-up legs of two busy aircraft around the ends of three months
    for k in range(700):
        date = dt.date(2007, 1, 1) + dt.timedelta(rng.choice([*range(27, 36), *range(57, 63)]))
        legs.append({
            "Year": 2007, "FlightDate": date, "DOT_ID_Reporting_Airline": 7, "Flight_Number_Reporting_Airline": k, "Tail_Number": rng.choice(["N1", "N2", None]),
            "OriginAirportID": rng.randint(1, 4), "DestAirportID": rng.randint(1, 4), "CRSDepTime": clock(rng.randint(0, 1439)), "CRSArrTime": clock(rng.randint(0, 1439)),
            "ArrDelay": rng.choice([None, "-5.00", "25.00", "200.00"]), "Cancelled": rng.choice(["0.00"] * 9 + ["1.00"]),
        })
    legs += legs[:5]

    def minutes(leg, column):
        return leg["FlightDate"].toordinal() * 1440 + int(leg[column][:2]) * 60 + int(leg[column][2:])

    expected, flown = set(), [leg for leg in legs if leg["Tail_Number"] and leg["Cancelled"] == "0.00"]
    for leg in flown:
        due = minutes(leg, "CRSArrTime")
        due += 1440 * (minutes(leg, "CRSDepTime") - due > 180)
        later = [t for o in flown if (o["Tail_Number"], o["OriginAirportID"]) == (leg["Tail_Number"], leg["DestAirportID"]) and 0 <= (t := minutes(o, "CRSDepTime")) - due <= 1440]
        if later and leg["ArrDelay"] and min(later) - due - float(leg["ArrDelay"]) < 30:
            ground = min(later) - due - int(float(leg["ArrDelay"]))
            expected.add((leg["Flight_Number_Reporting_Airline"], leg["Tail_Number"], leg["DestAirportID"], dt.date.fromordinal(min(later) // 1440), min(later) % 1440, ground))

    watched = tmp_path / "in"
    watched.mkdir()
    for month in (1, 2, 3):
        own = [leg for leg in legs if leg["FlightDate"].month == month]
        for part in (0, 1):  # a month's lines in any order and in several files
            (watched / f"otp_2007_{month:02d}.part-{part}.csv").write_text("\n".join([",".join(SOURCE) + ",", *map(line, own[part::2])]))
        found = run_tight_turns(spark, str(watched), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    rows = found.collect()
    assert len(rows) == len({r.FlightKey for r in rows}) == len(expected) > 50
    assert {tuple(r)[1:] for r in rows} == {e[1:] for e in expected}
    again = run_tight_turns(spark, str(watched), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))

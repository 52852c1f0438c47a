"""Forecast late arrivals from the schedule, learned from earlier flights.

The history is read as late shares: per carrier, airport, tail, hour, weekday and month, how much
later than usual flights are.  Few flights say little, so that such a difference is shrunk towards
none.  How far each kind of difference holds for the future is measured on the last year of the
history, with differences learned before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import materialize

#: Arrivals later than this many minutes are late.
TOLERANCE = 10

#: A difference seen on so many flights counts half.
SHRINK = 100.0

#: Pulls the weight of differences that tell nothing towards zero, as a share of the flights.
RIDGE = 1e-4


def schedule_levels() -> dict[str, Column]:
    """What is known of a flight before it leaves, as text; a missing value is a level like others."""
    kinds = {
        "carrier": F.col("CarrierID"), "origin": F.col("OriginAirportID"), "destination": F.col("DestAirportID"),
        "tail": F.col("TailNumber"), "departure": F.floor(F.col("SchedDepTime") / 60), "arrival": F.floor(F.col("SchedArrTime") / 60),
        "weekday": F.weekday("FlightDate"), "month": F.month("FlightDate"),
    }
    return {name: F.coalesce(value.cast("string"), F.lit("?")) for name, value in kinds.items()}


def is_late() -> Column:
    """Whether a flight arrived late; NULL unless it was flown and its arrival is known."""
    return F.when(F.col("Cancelled") == F.lit(False), F.col("ArrDelay") > TOLERANCE)


def differences(history: DataFrame, base: float) -> DataFrame:
    """Per kind and level, how far its late share lies above ``base``, shrunk; all in one scan."""
    pairs = F.inline(F.array(*[F.struct(F.lit(k).alias("Kind"), v.alias("Level")) for k, v in schedule_levels().items()]))
    known = history.withColumn("_late", is_late().cast("int")).where("_late is not null")
    above = (F.sum("_late") - F.count("*") * base) / (F.count("*") + SHRINK)
    return materialize(known.select("_late", pairs).groupBy("Kind", "Level").agg(above.alias("Above")), "late-shares")


def with_differences(flights: DataFrame, learned: DataFrame) -> DataFrame:
    """Adds one column per kind; a level that the history lacks makes no difference."""
    for kind, level in schedule_levels().items():
        part = learned.where(F.col("Kind") == kind).select(F.col("Level").alias("_level"), F.col("Above").alias(f"_{kind}"))
        flights = flights.withColumn("_own", level).join(part, F.col("_own") == F.col("_level"), "left").drop("_own", "_level")
        flights = flights.withColumn(f"_{kind}", F.coalesce(f"_{kind}", F.lit(0.0)))
    return flights


def fitted_weights(flights: DataFrame) -> np.ndarray | None:
    """Least-squares weights of 1 and the kinds of differences; None without flights.  One row of sums reaches the driver."""
    names = [f"_{kind}" for kind in schedule_levels()]
    terms = [F.lit(1.0), *map(F.col, names), is_late().cast("double")]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = flights.where(is_late().isNotNull()).agg(*[F.sum(terms[a] * terms[b]).alias(f"s{k}") for k, (a, b) in enumerate(pairs)]).first()
    if sums[0] is None:
        return None
    products = np.zeros((len(terms), len(terms)))
    for value, (a, b) in zip(sums, pairs):
        products[a, b] = products[b, a] = value
    ridge = np.diag([0.0] + [RIDGE * products[0, 0]] * len(names))
    return np.linalg.solve(products[:-1, :-1] + ridge, products[:-1, -1])


def late_arrival_forecast(fact: DataFrame, split: dt.date) -> DataFrame:
    """The chance of a late arrival for every flight from ``split`` on, learned from flights before it.

    ``Late`` is what happened, NULL where it isn't known; ``LateChance`` lies between 0 and 1.
    Without any known arrival before ``split`` it is one half.
    """
    history = fact.where(F.col("FlightDate") < F.lit(split))
    base = history.agg(F.avg(is_late().cast("int"))).first()[0]
    kinds = list(schedule_levels())
    weights = np.array([0.5 if base is None else base, *[0.0] * len(kinds)])
    learned = differences(history, weights[0])
    last_year = F.add_months(F.lit(split), -12)
    earlier = differences(history.where(F.col("FlightDate") < last_year), weights[0])
    fitted = fitted_weights(with_differences(history.where(F.col("FlightDate") >= last_year), earlier))
    if fitted is not None:
        weights = fitted
    scored = with_differences(fact.where(F.col("FlightDate") >= F.lit(split)), learned)
    chance = reduce(add, [F.lit(float(w)) * F.col(f"_{kind}") for w, kind in zip(weights[1:], kinds)], F.lit(float(weights[0])))
    return scored.select("FlightKey", "FlightDate", is_late().alias("Late"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("LateChance"))

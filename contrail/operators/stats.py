"""Airframe and carrier statistics over the fact, and the update that stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def half_up(value: F.Column, scale: int = 2, precision: int = 10) -> F.Column:
    """Round half up (away from zero) and store as ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: F.Column, count: F.Column, scale: int = 2) -> F.Column:
    """``total / count`` of whole numbers, rounded half up once.

    The quotient is taken in whole units of the last place, so that no earlier
    rounding, decimal or binary, can tip it over.
    """
    units = F.abs(total.cast("decimal(27,0)")) * F.lit(2 * 10**scale).cast("decimal(9,0)") + count
    whole = F.call_function("div", units, F.nullif(2 * count, F.lit(0)))
    return (F.signum(total).cast("int") * whole / F.lit(10**scale)).cast(f"decimal(10,{scale})")


def airframe_stats(fact: DataFrame) -> DataFrame:
    """Lifetime utilisation per known tail over flown flights.

    ``Cancelled`` must be false (NULL is excluded).  A NULL elapsed time counts
    as a flight and in the distance but not in the mean.
    """
    flown = fact.where(F.col("TailNumber").isNotNull() & (F.col("Cancelled") == F.lit(False)))
    agg = flown.groupBy("TailNumber").agg(
        F.min("FlightDate").alias("FirstFlightDate"),
        F.max("FlightDate").alias("LastFlightDate"),
        F.count(F.lit(1)).cast("int").alias("TotalFlights"),
        F.sum("ActualElapsedTime").cast("long").alias("TotalBlockMinutes"),
        F.sum("Distance").cast("long").alias("TotalDistance"),
        F.count("ActualElapsedTime").alias("_timed"),
    )
    return agg.select(
        "TailNumber",
        "FirstFlightDate",
        "LastFlightDate",
        "TotalFlights",
        "TotalBlockMinutes",
        "TotalDistance",
        exact_mean(F.col("TotalBlockMinutes"), F.col("_timed")).alias("AvgBlockMinutesPerCycle"),
    )


def carrier_fleet(fact: DataFrame) -> DataFrame:
    """Per carrier, its distinct known tails joined by ``", "`` in code-point order, and their number.

    Distinct (carrier, tail) pairs are formed first, so the list per carrier holds
    each tail once; its size is bounded by the carrier's fleet.
    """
    pairs = fact.where(F.col("TailNumber").isNotNull()).select("CarrierID", "TailNumber").distinct()
    agg = pairs.groupBy("CarrierID").agg(F.array_sort(F.collect_list("TailNumber")).alias("_tails"))
    return agg.select(
        "CarrierID",
        F.array_join("_tails", ", ").alias("TailNumbers"),
        F.size("_tails").cast("int").alias("TotalAirframes"),
    )


def update_from(dim: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """``UPDATE ... FROM ... JOIN``: matched rows take every new value, NULLs included.

    Unmatched rows keep their own values.  This is a left join with an explicit
    match flag, not ``coalesce``, so a new NULL overwrites an old value.
    """
    updated = [c for c in stats.columns if c not in keys]
    s = stats.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in updated]).withColumn("_matched", F.lit(True))
    j = dim.join(s, keys, "left")
    cols = []
    for c in dim.columns:
        if c in updated:
            cols.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(dim.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def airframe_stats_scheduled(fact: DataFrame) -> DataFrame:
    """Earlier airframe statistics: every scheduled row counts, cancelled included.

    The mean divides block minutes by all rows, so rows without a time lower it;
    ``AssociatedCarriers`` is the least carrier id.
    """
    known = fact.where(F.col("TailNumber").isNotNull())
    agg = known.groupBy("TailNumber").agg(
        F.min("FlightDate").alias("FirstFlightDate"),
        F.max("FlightDate").alias("LastFlightDate"),
        F.count(F.lit(1)).alias("TotalFlights"),
        F.sum("ActualElapsedTime").cast("long").alias("TotalBlockMinutes"),
        F.sum("Distance").cast("long").alias("TotalDistance"),
        F.min("CarrierID").alias("AssociatedCarriers"),
    )
    return agg.select(
        "TailNumber",
        "FirstFlightDate",
        "LastFlightDate",
        "TotalFlights",
        "TotalBlockMinutes",
        "TotalDistance",
        exact_mean(F.col("TotalBlockMinutes"), F.col("TotalFlights")).alias("AvgBlockMinutesPerCycle"),
        F.col("AssociatedCarriers").cast("int"),
    )


def tail_cycles(fact: DataFrame) -> DataFrame:
    """Per tail, the NULL tail being one group: date range, cycles, minutes, distance.

    ``MinutesPerCycle`` is integer division of minutes by cycles, toward zero.
    """
    agg = fact.groupBy("TailNumber").agg(
        F.min("FlightDate").alias("FirstFlight"),
        F.max("FlightDate").alias("LastFlight"),
        F.count(F.lit(1)).alias("Cycles"),
        F.sum("ActualElapsedTime").cast("long").alias("MinutesFlown"),
        F.sum("Distance").cast("long").alias("DistanceFlown"),
    )
    per_cycle = F.when(F.col("MinutesFlown").isNotNull(), F.expr("MinutesFlown div Cycles"))
    return agg.select("*", per_cycle.cast("long").alias("MinutesPerCycle"))


def carrier_station_tails(fact: DataFrame) -> DataFrame:
    """Per carrier, its (origin, tail) sightings: a tail counts once per origin."""
    triples = fact.select("CarrierID", "OriginAirportID", "TailNumber").distinct()
    agg = triples.groupBy("CarrierID").agg(
        F.array_sort(F.collect_list("TailNumber")).alias("_tails"),
        F.count("TailNumber").alias("TotalAirframes"),
    )
    return agg.select(
        "CarrierID",
        F.when(F.size("_tails") > 0, F.array_join("_tails", ", ")).alias("TailNumbers"),
        "TotalAirframes",
    )


def fleet_transfers(fact: DataFrame) -> DataFrame:
    """Tails flown by two or more carriers, with each carrier's dates in order of first use.

    Pairs are aggregated first; the ordering window then runs per tail over its
    few carriers only.
    """
    from pyspark.sql import Window

    pairs = fact.where(F.col("TailNumber").isNotNull()).groupBy("TailNumber", "CarrierID").agg(
        F.min("FlightDate").alias("FirstDate"),
        F.max("FlightDate").alias("LastDate"),
        F.count(F.lit(1)).alias("Flights"),
    )
    per_tail = Window.partitionBy("TailNumber")
    ordered = Window.partitionBy("TailNumber").orderBy("FirstDate", "CarrierID")
    pairs = pairs.withColumn("_n", F.count(F.lit(1)).over(per_tail)).where(F.col("_n") >= 2)
    return pairs.select(
        "TailNumber",
        "CarrierID",
        F.row_number().over(ordered).cast("int").alias("Sequence"),
        "FirstDate",
        "LastDate",
        "Flights",
    )


def airframe_wear(fact: DataFrame) -> DataFrame:
    """Per tail, utilisation intensity per active day over flown flights."""
    flown = fact.where(F.col("TailNumber").isNotNull() & (F.col("Cancelled") == F.lit(False)))
    agg = flown.groupBy("TailNumber").agg(
        F.count_distinct("FlightDate").alias("ActiveDays"),
        F.count(F.lit(1)).alias("Cycles"),
        F.coalesce(F.sum("ActualElapsedTime"), F.lit(0)).alias("_block"),
        F.sum("Distance").alias("_dist"),
        F.min("FlightDate").alias("_first"),
        F.max("FlightDate").alias("_last"),
    )
    span = (F.datediff("_last", "_first") + 1).cast("int")
    return agg.select(
        "TailNumber",
        "ActiveDays",
        "Cycles",
        (F.col("Cycles") / F.col("ActiveDays")).alias("CyclesPerDay"),
        (F.col("_block") / F.col("ActiveDays")).alias("BlockMinutesPerDay"),
        (F.col("_dist") / F.col("Cycles")).alias("DistancePerCycle"),
        span.alias("SpanDays"),
        (F.col("ActiveDays") / span).alias("Utilisation"),
    )

"""Aircraft rotations: each tail's legs in order, and what follows from the order.

A plain ``Window.partitionBy("TailNumber")`` would put every leg of a tail in
one task.  Here a leg's position in its tail's rotation is found in two levels
instead: a window per (tail, day) numbers the legs of a day, a small window
over one row per (tail, day) adds the legs of earlier days, and a join brings
the offset back.  Successor and predecessor legs are then plain equi-joins on
``(tail, position)``, which spread evenly over all tasks however busy a tail is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.stats import exact_mean
from contrail.schemas import CAUSES

TAIL = "TailNumber"
DAY = "FlightDate"


def leg_order() -> list[Column]:
    """Legs of a tail: by date, scheduled departure (NULL first), then flight key."""
    return [F.asc(DAY), F.asc_nulls_first("SchedDepTime"), F.asc("FlightKey")]


def flown_legs(fact: DataFrame) -> DataFrame:
    """Legs of a rotation: flown flights (``Cancelled`` false) with a known tail."""
    return fact.where(F.col(TAIL).isNotNull() & (F.col("Cancelled") == F.lit(False)))


def running_total(df: DataFrame, value: Column, name: str, how: str = "sum") -> DataFrame:
    """Per tail, the running ``sum`` or ``max`` of ``value`` in leg order, current leg included.

    Two levels: within each (tail, day), then across days over one row per
    (tail, day).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    inner_w = Window.partitionBy(TAIL, DAY).orderBy(*leg_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_v", value).withColumn("_inner", agg("_v").over(inner_w))
    days = df.groupBy(TAIL, DAY).agg(agg("_v").alias("_day"))
    before = Window.partitionBy(TAIL).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_offset", agg("_day").over(before)).drop("_day")
    df = df.join(days, [TAIL, DAY], "left")
    if how == "sum":
        total = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_inner"), F.lit(0))
    else:
        total = F.greatest(F.col("_offset"), F.col("_inner"))
    return df.withColumn(name, total).drop("_v", "_inner", "_offset")


def sequence_legs(legs: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Adds ``LegSeq``: the leg's 1-based position in its tail's rotation.

    The sequenced legs feed self-joins on both sides, so by default they are
    written once to the shared checkpoint folder: neither side recomputes the
    windows, and a lost executor does not send the job back to the raw rows.
    """
    out = running_total(legs, F.lit(1), "LegSeq", "sum")
    out = out.withColumn("LegSeq", F.col("LegSeq").cast("long"))
    if checkpoint:
        from contrail.sources.tables import materialize

        out = materialize(out)
    return out


def neighbour(seq_legs: DataFrame, columns: list[str], step: int, prefix: str) -> DataFrame:
    """Joins the columns of the leg ``step`` positions later (``-1``: earlier) of the same tail."""
    other = seq_legs.select(
        F.col(TAIL).alias("_t"),
        (F.col("LegSeq") - step).alias("_s"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    j = seq_legs.join(other, (F.col(TAIL) == F.col("_t")) & (F.col("LegSeq") == F.col("_s")), "left")
    return j.drop("_t", "_s")


def next_leg(fact: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """For each flown leg with a known tail, the origin, departure and date of the next leg."""
    carry = carry or []
    cols = ["FlightKey", TAIL, DAY, "SchedDepTime", "SchedArrTime", "OriginAirportID", "DestAirportID", *carry]
    legs = sequence_legs(flown_legs(fact).select(*dict.fromkeys(cols)))
    nxt = neighbour(legs, ["OriginAirportID", "SchedDepTime", DAY, *carry], 1, "_n_")
    return nxt.select(
        *[c for c in cols if c != "OriginAirportID" and c not in carry],
        F.col("_n_OriginAirportID").alias("NextOrigin"),
        F.col("_n_SchedDepTime").alias("NextSchedDep"),
        F.col(f"_n_{DAY}").alias("NextDate"),
        "OriginAirportID",
        *carry,
        *[F.col(f"_n_{c}").alias(f"Next{c}") for c in carry],
        "LegSeq",
    )


def turnarounds(next_legs: DataFrame) -> DataFrame:
    """Scheduled ground time before the next departure from the arrival airport.

    The arrival is dated on the departure day, so an overnight leg overstates
    its turnaround by a day; negative and multi-day values are kept.
    """
    pairs = next_legs.where(F.col("NextOrigin") == F.col("DestAirportID"))
    turn = F.datediff("NextDate", DAY) * 1440 + F.col("NextSchedDep") - F.col("SchedArrTime")
    return pairs.select(
        "FlightKey", TAIL, F.col("DestAirportID").alias("AirportID"), DAY, "NextDate", turn.cast("int").alias("TurnMinutes")
    )


def dst_active(local_date: Column) -> Column:
    """US daylight time on a local date: April-October rules to 2006, March-November from 2007."""
    y = F.year(local_date)
    start_old = F.next_day(F.make_date(y, F.lit(3), F.lit(31)), "Sun")
    end_old = F.date_sub(F.next_day(F.make_date(y, F.lit(10), F.lit(24)), "Sun"), 1)
    start_new = F.next_day(F.make_date(y, F.lit(3), F.lit(7)), "Sun")
    end_new = F.date_sub(F.next_day(F.make_date(y, F.lit(10), F.lit(31)), "Sun"), 1)
    start = F.when(y >= 2007, start_new).otherwise(start_old)
    end = F.when(y >= 2007, end_new).otherwise(end_old)
    return (local_date >= start) & (local_date <= end)


def local_to_utc(date: Column, minutes: Column, offset: Column, observes_dst: Column) -> Column:
    """UTC instant of a local wall-clock time, from a standard offset and a DST flag."""
    shift = offset + F.when(observes_dst & dst_active(date), F.lit(60)).otherwise(F.lit(0))
    seconds = F.unix_date(date).cast("long") * 86400 + (minutes - shift).cast("long") * 60
    return F.timestamp_seconds(seconds)


def midnight_as_zero(raw: str) -> Column:
    """Raw ``hhmm`` to minutes, reading ``2400`` as midnight at the start of the day."""
    from contrail.functions import clock_minutes

    return F.when(F.col(raw) == "2400", F.lit(0)).otherwise(clock_minutes(raw))


def turnarounds_utc(next_legs: DataFrame, offsets: DataFrame) -> DataFrame:
    """Turnarounds on a UTC clock: local times converted with each airport's offset.

    ``next_legs`` must carry raw ``CRSDepTime`` (and the next leg's) and
    ``CRSElapsedTime``.  The offsets table holds one row per airport and is broadcast.
    """
    pairs = next_legs.where(F.col("NextOrigin") == F.col("DestAirportID"))
    off = F.broadcast(offsets.select("AirportID", "UtcOffsetMinutes", "ObservesDst"))
    o = off.select(F.col("AirportID").alias("OriginAirportID"), F.col("UtcOffsetMinutes").alias("_oo"), F.col("ObservesDst").alias("_od"))
    d = off.select(F.col("AirportID").alias("DestAirportID"), F.col("UtcOffsetMinutes").alias("_do"), F.col("ObservesDst").alias("_dd"))
    j = pairs.join(o, "OriginAirportID", "left").join(d, "DestAirportID", "left")
    dep = local_to_utc(F.col(DAY), midnight_as_zero("CRSDepTime"), F.col("_oo"), F.col("_od"))
    nxt = local_to_utc(F.col("NextDate"), midnight_as_zero("NextCRSDepTime"), F.col("_do"), F.col("_dd"))
    arr = F.timestamp_seconds(F.unix_seconds(dep) + F.col("CRSElapsedTime").cast("long") * 60)
    turn = ((F.unix_seconds(nxt) - F.unix_seconds(arr)) / 60).cast("int")
    return j.select("FlightKey", dep.alias("DepUtc"), arr.alias("ArrUtc"), nxt.alias("NextDepUtc"), turn.alias("TurnMinutes"))


def continuous_hops(fact: DataFrame) -> DataFrame:
    """Per tail, chains of legs each departing where the previous one landed.

    A chain breaks at a tail's first leg and wherever the origin differs from
    the previous leg's destination; the chain number is a running count of
    breaks, and chain lengths are a count per (tail, chain).
    """
    legs = sequence_legs(flown_legs(fact).select("FlightKey", TAIL, DAY, "SchedDepTime", "OriginAirportID", "DestAirportID"))
    legs = neighbour(legs, ["DestAirportID"], -1, "_p_")
    brk = F.col("_p_DestAirportID").isNull() | (F.col("OriginAirportID") != F.col("_p_DestAirportID"))
    legs = running_total(legs, F.when(brk, 1).otherwise(0), "_chain", "sum")
    chains = legs.groupBy(TAIL, "_chain").agg(F.count(F.lit(1)).alias("_len"))
    per_tail = chains.groupBy(TAIL).agg(
        F.sum("_len").alias("Legs"), F.count(F.lit(1)).alias("Chains"), F.max("_len").cast("int").alias("MaxContinuousHops")
    )
    avg = exact_mean(F.col("Legs"), F.col("Chains"))
    return per_tail.select(TAIL, F.col("Legs").cast("long"), "Chains", "MaxContinuousHops", avg.alias("AvgContinuousHops"))


def delay_propagation(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """How much late-aircraft delay the previous leg's late arrival explains, per group."""
    by = by or ["CarrierID", "Yr"]
    cols = ["FlightKey", TAIL, DAY, "SchedDepTime", "OriginAirportID", "DestAirportID", "CarrierID", "ArrDelay",
            *CAUSES.values()]
    legs = sequence_legs(flown_legs(fact).select(*cols))
    legs = neighbour(legs, ["ArrDelay", "DestAirportID"], -1, "_p_")
    prev = F.when(F.col("_p_DestAirportID") == F.col("OriginAirportID"), F.col("_p_ArrDelay"))
    lad = F.col("LateAircraftDelay").cast("long")
    explained = F.when(prev > 0, F.least(lad, prev.cast("long"))).otherwise(F.lit(0))
    legs = legs.where(F.col("LateAircraftDelay").isNotNull()).withColumn("Yr", F.year(DAY).cast("smallint"))
    causes = sum((F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in CAUSES.values()), F.lit(0))
    agg = legs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Legs"),
        F.sum(lad).alias("LateAircraftMinutes"),
        F.sum(explained).alias("ExplainedMinutes"),
        F.sum(causes).alias("_causes"),
    )
    return agg.select(
        *by, "Legs", "LateAircraftMinutes", "ExplainedMinutes",
        F.try_divide(F.col("ExplainedMinutes").cast("double"), F.col("LateAircraftMinutes").cast("double")).alias("ExplainedShare"),
        F.try_divide(F.col("LateAircraftMinutes").cast("double"), F.col("_causes").cast("double")).alias("CauseShare"),
    )


def delay_chain_roots(fact: DataFrame) -> DataFrame:
    """Trace each late-aircraft delay back to the leg where its chain began.

    The root of a leg is the latest earlier leg without late-aircraft delay (a
    running ``max`` of such positions), or the tail's first leg.  Depth is the
    number of legs walked back; a first leg with late-aircraft delay is its own
    root at depth 0.
    """
    cols = ["FlightKey", TAIL, DAY, "SchedDepTime", *CAUSES.values()]
    legs = sequence_legs(flown_legs(fact).select(*cols))
    lad = F.col("LateAircraftDelay")
    quiet = lad.isNull() | (lad <= 0)
    legs = running_total(legs, F.when(quiet, F.col("LegSeq")), "_quiet", "max")
    late = legs.where(lad > 0).withColumn("_root", F.coalesce(F.col("_quiet"), F.lit(1)).cast("long"))
    names = list(CAUSES)
    vals = [F.coalesce(F.col(c), F.lit(0)) for c in CAUSES.values()]
    best = F.greatest(*vals)
    pick = F.lit(None).cast("string")
    for label, v in reversed(list(zip(names, vals))):
        pick = F.when((v == best) & (best > 0), F.lit(label)).otherwise(pick)
    roots = legs.select(
        F.col(TAIL).alias("_t"), F.col("LegSeq").alias("_s"), F.col("FlightKey").alias("RootFlightKey"),
        pick.alias("RootCause"),
    )
    j = late.join(roots, (F.col(TAIL) == F.col("_t")) & (F.col("_root") == F.col("_s")), "left")
    return j.select("FlightKey", TAIL, "RootFlightKey", (F.col("LegSeq") - F.col("_root")).cast("int").alias("Depth"), "RootCause")


def buffer_what_if(fact: DataFrame, buffers: tuple[int, ...] = (5, 10, 15, 20, 30)) -> DataFrame:
    """Late-aircraft minutes that extra ground time before every leg would have saved, per carrier and year.

    A leg saves what it inherited, but at most the buffer plus what the leg before it saved, if the
    aircraft went on from where it had landed.  For the leg at position i that is
    ``i * buffer - max(j * buffer - inherited(j))`` over all legs j up to i, where a leg that starts
    anew also counts as ``(j - 1) * buffer``.  So a running maximum is enough: within each day, then
    over one row per tail and day.
    """
    legs = sequence_legs(flown_legs(fact).select("FlightKey", TAIL, DAY, "SchedDepTime", "CarrierID", "OriginAirportID", "DestAirportID", "LateAircraftDelay"))
    legs = neighbour(legs, ["DestAirportID"], -1, "_p_").withColumn("_inherited", F.greatest(F.coalesce("LateAircraftDelay", F.lit(0)), F.lit(0)).cast("long"))
    connected = F.coalesce(F.col("_p_DestAirportID") == F.col("OriginAirportID"), F.lit(False))
    in_day = Window.partitionBy(TAIL, DAY).orderBy("LegSeq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(TAIL).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    spent = {b: F.greatest(F.col("LegSeq") * b - F.col("_inherited"), F.when(~connected, (F.col("LegSeq") - 1) * b)) for b in buffers}
    legs = legs.withColumns({f"_in{b}": F.max(v).over(in_day) for b, v in spent.items()})
    days = legs.groupBy(TAIL, DAY).agg(*[F.max(f"_in{b}").alias(f"_day{b}") for b in buffers])
    days = days.select(TAIL, DAY, *[F.max(f"_day{b}").over(earlier).alias(f"_before{b}") for b in buffers])
    saved = F.inline(F.array(*[
        F.struct(F.lit(b).alias("Buffer"), (F.col("LegSeq") * b - F.greatest(f"_in{b}", f"_before{b}")).alias("_saved")) for b in buffers
    ]))
    rows = legs.join(days, [TAIL, DAY]).select("CarrierID", F.year(DAY).cast("smallint").alias("Yr"), "_inherited", saved)
    agg = rows.groupBy("Buffer", "CarrierID", "Yr").agg(
        F.count(F.lit(1)).alias("Legs"), F.sum("_inherited").alias("InheritedMinutes"), F.sum("_saved").alias("SavedMinutes")
    )
    return agg.withColumn("SavedShare", F.when(F.col("InheritedMinutes") != 0, F.col("SavedMinutes") / F.col("InheritedMinutes")))


def fleet_utilisation(fact: DataFrame) -> DataFrame:
    """Per carrier and month: active tails, legs per tail-day and mean same-day ground time.

    Legs are flown flights with a known tail.  A same-day turn is a leg whose
    tail next departs from the arrival airport on the same date; its ground
    time is the scheduled departure minus the scheduled arrival.  Utilisation
    rises with legs per tail-day and falls with longer turns, for example
    around a merger when aircraft change hands.
    """
    legs = flown_legs(fact)
    base = legs.groupBy("CarrierID", "FlightMonth").agg(
        F.count_distinct(TAIL).alias("ActiveTails"),
        F.count(F.lit(1)).alias("Legs"),
        F.count_distinct(TAIL, DAY).alias("TailDays"),
    )
    pairs = next_leg(fact, carry=["CarrierID", "FlightMonth"])
    same_day = pairs.where((F.col("NextOrigin") == F.col("DestAirportID")) & (F.col("NextDate") == F.col(DAY)))
    turns = same_day.groupBy("CarrierID", "FlightMonth").agg(
        F.count(F.lit(1)).alias("SameDayTurns"),
        F.avg(F.col("NextSchedDep") - F.col("SchedArrTime")).alias("MeanTurnMinutes"),
    )
    out = base.join(turns, ["CarrierID", "FlightMonth"], "left")
    return out.select(
        "CarrierID", "FlightMonth", "ActiveTails", "Legs", "TailDays",
        (F.col("Legs") / F.col("TailDays")).alias("LegsPerTailDay"),
        F.coalesce("SameDayTurns", F.lit(0)).alias("SameDayTurns"),
        "MeanTurnMinutes",
    )

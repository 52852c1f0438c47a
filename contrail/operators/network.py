"""The route network: causes of delay by part of the network, rivals on a route, change and recovery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import as_int, as_minutes
from contrail.operators.measures import flown, ratio
from contrail.schemas import CAUSES
from contrail.sources.tables import materialize

ROUTE = ["OriginAirportID", "DestAirportID"]

#: Raw columns that ``diversion_alternates`` reads beside the fact.
DIVERSION_COLUMNS = [f"Div{n}{part}" for n in range(1, 6) for part in ("AirportID", "TotalGTime")]


def on_time_arrival() -> F.Column:
    """Arrived within ten minutes of schedule; false without a delay value."""
    return F.coalesce(F.abs("ArrDelay") <= 10, F.lit(False))


def delay_cause_drilldown(fact: DataFrame) -> DataFrame:
    """Minutes per delay cause and the dominant one, for the network, carriers, airports and routes by season.

    Flights are summed per carrier, route and quarter first, so that only those sums are
    repeated for each level and season.
    """
    minutes = [f"{cause}Minutes" for cause in CAUSES]
    values = [F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in CAUSES.values()]
    base = fact.where(F.greatest(*values) > 0).groupBy("CarrierID", *ROUTE, F.quarter("FlightDate").alias("_q")).agg(
        F.count(F.lit(1)).alias("Flights"), *[F.sum(v).alias(m) for v, m in zip(values, minutes)]
    )
    levels = {"network": F.lit("all"), "carrier": F.col("CarrierID"), "airport": F.col("OriginAirportID"), "route": F.concat_ws("|", *ROUTE)}
    entities = F.array(*[F.struct(F.lit(k).alias("Level"), v.cast("string").alias("Entity")) for k, v in levels.items()])
    seasons = F.explode(F.array(F.concat(F.lit("Q"), "_q"), F.lit("all")))
    rows = base.select("*", F.inline(entities)).withColumn("Season", seasons)
    agg = rows.groupBy("Level", "Entity", "Season").agg(*[F.sum(c).alias(c) for c in ("Flights", *minutes)])
    most = F.greatest(*minutes)
    dominant = F.coalesce(*[F.when(F.col(m) == most, F.lit(cause)) for cause, m in zip(CAUSES, minutes)])
    total = sum((F.col(m) for m in minutes), F.lit(0))
    return agg.select("*", dominant.alias("DominantCause"), ratio(most, total).alias("DominantShare"))


def same_route_benchmark(fact: DataFrame) -> DataFrame:
    """Each carrier's on-time share beside what its rivals reach on the same mix of routes, per year.

    Only flights on routes that another carrier flew in the same year count.
    """
    per_route = fact.where(flown()).groupBy("CarrierID", F.year("FlightDate").cast("smallint").alias("Yr"), *ROUTE).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(on_time_arrival()).alias("_on")
    )
    # one row per carrier, route and year from here on: a window holds a route's carriers
    route = Window.partitionBy("Yr", *ROUTE)
    rivals = per_route.select("*", (F.sum("_n").over(route) - F.col("_n")).alias("_rn"), (F.sum("_on").over(route) - F.col("_on")).alias("_ron"))
    return rivals.where("_rn > 0").groupBy("CarrierID", "Yr").agg(
        F.count(F.lit(1)).alias("Routes"),
        F.sum("_n").alias("Flights"),
        ratio(F.sum("_on"), F.sum("_n")).alias("OnTimeShare"),
        ratio(F.sum(F.col("_n") * F.col("_ron") / F.col("_rn")), F.sum("_n")).alias("RivalShare"),
    )


def network_shape_change(fact: DataFrame, baseline: int | None = None) -> DataFrame:
    """Routes kept, opened and lost per month against the same month of a baseline year (the earliest by default).

    ``ShapeOverlap`` sums the lesser of a route's two traffic shares: 1 for the same
    shape at any volume, 0 without a common route.
    """
    legs = fact.where(flown())
    if baseline is None:
        baseline = legs.agg(F.year(F.min("FlightDate"))).first()[0]
    month = [F.year("FlightDate").cast("smallint").alias("Yr"), F.month("FlightDate").cast("smallint").alias("Mnth")]
    routes = legs.groupBy(*month, *ROUTE).agg(F.count(F.lit(1)).alias("_n"))
    months = routes.groupBy("Yr", "Mnth").agg(F.sum("_n").alias("_all"), F.count(F.lit(1)).alias("Routes"))
    shares = routes.join(months, ["Yr", "Mnth"]).withColumn("_share", F.col("_n") / F.col("_all"))
    before = shares.where(F.col("Yr") == baseline).select("Mnth", *ROUTE, F.col("_share").alias("_before"))
    compared = shares.join(before, ["Mnth", *ROUTE], "left").groupBy("Yr", "Mnth").agg(
        F.first("Routes").alias("Routes"),
        F.count("_before").alias("_kept"),
        F.coalesce(F.sum(F.when(F.col("_before").isNotNull(), F.least("_share", "_before"))), F.lit(0.0)).alias("_overlap"),
    )
    known = months.where(F.col("Yr") == baseline).select("Mnth", F.col("Routes").alias("_routes"))
    has = F.col("_routes").isNotNull()
    return compared.join(known, "Mnth", "left").select(
        "Yr", "Mnth", "Routes",
        F.when(has, F.col("_kept")).alias("KeptRoutes"),
        F.when(has, F.col("Routes") - F.col("_kept")).alias("NewRoutes"),
        (F.col("_routes") - F.col("_kept")).alias("LostRoutes"),
        F.when(has, F.col("_overlap")).alias("ShapeOverlap"),
    )


def diversion_alternates(fact: DataFrame) -> DataFrame:
    """Where diverted flights landed, per planned destination: use, time on the ground and flights that still arrived.

    ``fact`` also has the raw ``DIVERSION_COLUMNS`` of each flight.
    """
    landings = F.array(*[
        F.struct(as_int(f"Div{n}AirportID").alias("AlternateAirportID"), as_minutes(f"Div{n}TotalGTime").alias("_ground")) for n in range(1, 6)
    ])
    rows = fact.where("Diverted").select("FlightKey", "DestAirportID", F.col("DivReachedDest").alias("_reached"), F.inline(landings))
    agg = rows.where("AlternateAirportID is not null").groupBy("DestAirportID", "AlternateAirportID").agg(
        F.count(F.lit(1)).alias("Landings"),
        F.count_distinct("FlightKey").alias("Flights"),
        F.count_distinct(F.when(F.col("_reached"), F.col("FlightKey"))).alias("ReachedFlights"),
        F.avg("_ground").alias("MeanGroundMinutes"),
    )
    rank = F.row_number().over(Window.partitionBy("DestAirportID").orderBy(F.desc("Landings"), "AlternateAirportID"))
    return agg.select("DestAirportID", "AlternateAirportID", rank.alias("Rank"), "Landings", "Flights", "ReachedFlights", "MeanGroundMinutes")


def station_recovery(fact: DataFrame) -> DataFrame:
    """Per airport, how many departures after a cancelled or diverted one the next normal departure comes.

    A day's departures are numbered in a window of their own and summed up; a disruption without a
    normal departure on its day is carried over the days, of which an airport has few.  So a
    hub's departures never meet in one task.
    """
    airport = "OriginAirportID"
    disrupted = F.coalesce("Cancelled", F.lit(False)) | F.coalesce("Diverted", F.lit(False))
    normal = ~disrupted & F.coalesce(flown() & (F.abs("DepDelay") <= 10), F.lit(False))
    in_day = Window.partitionBy(airport, "FlightDate").orderBy(F.asc_nulls_first("SchedDepTime"), "FlightKey")
    legs = fact.select(airport, "FlightDate", "SchedDepTime", "FlightKey", disrupted.alias("_bad"), normal.alias("_normal"))
    legs = legs.withColumn("_at", F.row_number().over(in_day).cast("long")).withColumn("_normal_at", F.when(F.col("_normal"), F.col("_at")))
    # in reverse order the frame grows by one row at a time; one that shrinks is computed anew for every row
    backwards = Window.partitionBy(airport, "FlightDate").orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    legs = legs.withColumn("_next", F.min("_normal_at").over(backwards))
    same_day = F.when(F.col("_bad"), F.col("_next") - F.col("_at"))
    open_at = F.when(F.col("_bad") & F.col("_next").isNull(), F.col("_at"))
    days = legs.groupBy(airport, "FlightDate").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_normal_at").alias("_first"), F.count_if("_bad").alias("_disruptions"),
        F.count(same_day).alias("_recovered"), F.sum(same_day).alias("_legs"), F.max(same_day).alias("_most"),
        F.count(open_at).alias("_open"), F.sum(open_at).alias("_open_sum"), F.min(open_at).alias("_open_first"),
    )
    by_day = Window.partitionBy(airport).orderBy("FlightDate")
    days = days.withColumn("_before", F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
    later_days = Window.partitionBy(airport).orderBy(F.desc("FlightDate")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.min(F.col("_before") + F.col("_first")).over(later_days)
    days = days.withColumn("_reach", following - F.col("_before"))
    later = F.when(F.col("_reach").isNotNull(), F.col("_open"))
    agg = days.groupBy(airport).agg(
        F.sum("_disruptions").alias("Disruptions"),
        (F.sum("_recovered") + F.coalesce(F.sum(later), F.lit(0))).alias("Recovered"),
        (F.coalesce(F.sum("_legs"), F.lit(0)) + F.coalesce(F.sum(F.col("_open") * F.col("_reach") - F.col("_open_sum")), F.lit(0))).alias("_total"),
        F.greatest(F.max("_most"), F.max(F.col("_reach") - F.col("_open_first"))).alias("MaxLegs"),
    )
    return agg.select(airport, "Disruptions", "Recovered", ratio(F.col("_total"), F.col("Recovered")).alias("MeanLegs"), "MaxLegs")


def exposed_departures(legs: DataFrame, minutes: int) -> DataFrame:
    """Adds ``Exposed``: whether another aircraft whose leg is a ``_seed`` reached the airport up to ``minutes`` before the departure.

    Arrivals and departures of an airport are put in one order by time, in blocks of as many
    minutes; an arrival also counts in the next block.  A window then sees only the events of an
    hour or so, however busy the airport is, and no pair of flights is formed.
    """
    departures = legs.select(F.col("OriginAirportID").alias("_airport"), F.col("_left").alias("_time"), F.struct(*legs.columns).alias("_leg"),
                             F.lit(None).cast("string").alias("_tail"), F.expr(f"_left div {minutes}").alias("_block"))
    arrivals = legs.where("_seed").select(
        F.col("DestAirportID").alias("_airport"), F.col("_reached").alias("_time"), F.lit(None).cast(departures.schema["_leg"].dataType).alias("_leg"),
        F.col("TailNumber").alias("_tail"), F.explode(F.sequence(F.expr(f"_reached div {minutes}"), F.expr(f"_reached div {minutes} + 1"))).alias("_block"),
    )
    before = Window.partitionBy("_airport", "_block").orderBy("_time").rangeBetween(-minutes, -1)
    seen = departures.unionByName(arrivals).withColumn("_first", F.min("_tail").over(before)).withColumn("_last", F.max("_tail").over(before))
    other = (F.col("_first") != F.col("_leg.TailNumber")) | (F.col("_last") != F.col("_leg.TailNumber"))
    return seen.where("_leg is not null").select("_leg.*", F.coalesce(other, F.lit(False)).alias("Exposed"))


def network_delay_spread(fact: DataFrame, hops: int = 3, late: int = 30, minutes: int = 60) -> DataFrame:
    """Do delays spread through airports, from one aircraft to others?

    A departure is exposed when another aircraft came in ``late`` or more minutes behind schedule at
    its airport up to ``minutes`` before the scheduled departure.  At hop 1 any late arrival counts;
    at each further hop only those of flights that were themselves exposed at the hop before.  Per hop
    and exposure: departures, their mean delay and the share leaving 15 or more minutes late.  Where
    delays spread, exposed departures stay worse than others hop after hop.

    Takes flown flights with a known tail, schedule and delays.  Times are local, and a scheduled
    arrival before the departure is on the next day.
    """
    day = F.datediff("FlightDate", F.lit("1970-01-01")) * 1440
    lands = F.col("SchedArrTime") + F.when(F.col("SchedArrTime") < F.col("SchedDepTime"), 1440).otherwise(0) + F.col("ArrDelay")
    legs = fact.where(flown()).select(
        "FlightKey", "TailNumber", "OriginAirportID", "DestAirportID", "DepDelay", (F.col("ArrDelay") >= late).alias("_late"),
        (day + F.col("SchedDepTime")).cast("long").alias("_left"), (day + lands).cast("long").alias("_reached"),
    ).dropna()
    legs, found = legs.withColumn("_seed", F.col("_late")), []
    for hop in range(1, hops + 1):
        legs = materialize(exposed_departures(legs, minutes), "exposed-departures")
        found.append(legs.groupBy("Exposed").agg(
            F.count(F.lit(1)).alias("Departures"), F.avg("DepDelay").alias("MeanDepDelay"), F.avg((F.col("DepDelay") >= 15).cast("int")).alias("LateShare")
        ).select(F.lit(hop).alias("Hop"), "*"))
        legs = legs.withColumn("_seed", F.col("_late") & F.col("Exposed")).drop("Exposed")
    return reduce(DataFrame.unionByName, found)

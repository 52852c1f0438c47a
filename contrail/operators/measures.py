"""Report measures over the star: each is an aggregate in a filter context.

A filter context is a ``where`` on the star plus a ``groupBy`` list.  Measures
that need rows the context would remove (prior year, all carriers) take their
filters as arguments and apply them after the shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.schemas import CAUSES
from contrail.sources.tables import materialize


def flown() -> Column:
    """A flown flight: ``Cancelled`` is false (NULL counts as not flown)."""
    return F.col("Cancelled") == F.lit(False)


def flight_star(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_carrier: DataFrame,
    dim_airport: DataFrame | None,
    dim_airframe: DataFrame | None = None,
    fact_columns: list[str] | None = None,
) -> DataFrame:
    """Attach date, carrier, origin, destination and airframe attributes to each fact row.

    Left joins keep every fact row.  No join strategy is forced: the dimensions
    are small stored tables (days, airlines, airports, tails), so Spark's planner
    sees their real size and broadcasts them below its broadcast threshold, with
    a sort-merge join beyond it.
    Without ``dim_airframe`` the airframe join is skipped (measures do not use it).
    """
    fact_columns = fact_columns or [
        "FlightKey", "FlightDate", "CarrierID", "OriginAirportID", "DestAirportID",
        "TailNumber", "DepDelay", "ArrDelay", "Cancelled", "Diverted",
    ]
    d = dim_date.select("FlightDate", "Yr", "Mnth", "DayName", "IsWeekend")
    c = dim_carrier.select("CarrierID", F.col("IATA").alias("CarrierIATA"), "AirlineName")
    if dim_airport is not None:
        o = dim_airport.select(
            F.col("AirportID").alias("OriginAirportID"),
            F.col("IATA").alias("OriginIATA"),
            F.col("CityName").alias("OriginCityName"),
        )
        de = dim_airport.select(
            F.col("AirportID").alias("DestAirportID"),
            F.col("IATA").alias("DestIATA"),
            F.col("CityName").alias("DestCityName"),
        )
    star = fact.select(*fact_columns).join(d, "FlightDate", "left").join(c, "CarrierID", "left")
    extra = ["Yr", "Mnth", "DayName", "IsWeekend", "CarrierIATA", "AirlineName"]
    if dim_airport is not None:
        star = star.join(o, "OriginAirportID", "left").join(de, "DestAirportID", "left")
        extra += ["OriginIATA", "OriginCityName", "DestIATA", "DestCityName"]
    if dim_airframe is not None:
        a = dim_airframe.select("TailNumber", F.col("TotalFlights").alias("AirframeFlights"))
        star = star.join(a, "TailNumber", "left")
        extra.append("AirframeFlights")
    return star.select(*fact_columns, *extra)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def on_time_columns(delay: str, tolerance: int = 10, prefix: str = "") -> list[Column]:
    """Flown and on-time counts: flown means ``Cancelled`` is false; the band is two-sided."""
    on_time = flown() & (F.abs(F.col(delay)) <= tolerance)
    return [
        F.count_if(flown()).alias(f"{prefix}FlownFlights"),
        F.count_if(on_time).alias(f"{prefix}OnTimeFlights"),
    ]


def on_time(star: DataFrame, delay: str, by: list[str], tolerance: int = 10) -> DataFrame:
    """Share of flown flights within ``tolerance`` minutes of schedule, per group.

    A flown flight with a NULL delay stays in the denominator as not on time.
    """
    agg = star.groupBy(*by).agg(*on_time_columns(delay, tolerance))
    return agg.withColumn("OnTimeShare", ratio(F.col("OnTimeFlights"), F.col("FlownFlights")))


def on_time_departure(star: DataFrame, by: list[str] | None = None, tolerance: int = 10) -> DataFrame:
    return on_time(star, "DepDelay", by or ["OriginAirportID"], tolerance)


def on_time_arrival(star: DataFrame, by: list[str] | None = None, tolerance: int = 10) -> DataFrame:
    return on_time(star, "ArrDelay", by or ["CarrierID", "Yr"], tolerance)


def flight_count(star: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Scheduled flights per group, cancelled and diverted included."""
    return star.groupBy(*(by or ["Yr", "Mnth", "CarrierID"])).agg(F.count(F.lit(1)).alias("Flights"))


def cancellations(star: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Cancelled flights and their share of all scheduled flights."""
    agg = star.groupBy(*(by or ["Yr", "Mnth", "CarrierID"])).agg(
        F.count(F.lit(1)).alias("Flights"), F.count_if(F.col("Cancelled")).alias("CancelledFlights")
    )
    return agg.withColumn("CancellationRate", ratio(F.col("CancelledFlights"), F.col("Flights")))


def diversions(star: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Diverted flights and their share of all scheduled flights."""
    agg = star.groupBy(*(by or ["OriginAirportID"])).agg(
        F.count(F.lit(1)).alias("Flights"), F.count_if(F.col("Diverted")).alias("DivertedFlights")
    )
    return agg.withColumn("DiversionRate", ratio(F.col("DivertedFlights"), F.col("Flights")))


def prior_year(current: DataFrame, keys: list[str], values: dict[str, str], year: str = "Yr") -> DataFrame:
    """Join each period to the same period one year earlier.

    A join on the shifted year, not ``lag``, so a missing year gives NULL and
    never the nearest earlier period.  ``values`` maps value columns to the
    names their prior-year copies take.
    """
    py = current.select(
        (F.col(year) + 1).cast(current.schema[year].dataType).alias(year),
        *[F.col(k) for k in keys if k != year],
        *[F.col(v).alias(n) for v, n in values.items()],
    )
    return current.join(py, keys, "left")


def change(cy: Column, py: Column) -> Column:
    """``(CY - PY) / PY``; NULL when PY is NULL or 0."""
    return F.try_divide((cy - py).cast("double"), py.cast("double"))


def flights_yoy(star: DataFrame) -> DataFrame:
    """Flights per carrier and month beside the same month a year earlier."""
    keys = ["Yr", "Mnth", "CarrierID"]
    cy = flight_count(star, keys).withColumnRenamed("Flights", "FlightsCY")
    j = prior_year(cy, keys, {"FlightsCY": "FlightsPY"})
    return j.select(*keys, "FlightsCY", "FlightsPY", change(F.col("FlightsCY"), F.col("FlightsPY")).alias("YoYPct"))


def kpi_cards(star: DataFrame) -> DataFrame:
    """Current, prior-year and change of each headline measure per month.

    All five base measures come from one aggregation; the cards are an unpivot of
    it, shifted by a year with a self-join on the small monthly result.
    """
    keys = ["Yr", "Mnth"]
    agg = star.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.count_if(flown()).alias("_flown"),
        F.count_if(flown() & (F.abs("DepDelay") <= 10)).alias("_dep_on"),
        F.count_if(flown() & (F.abs("ArrDelay") <= 10)).alias("_arr_on"),
        F.count_if(F.col("Cancelled")).alias("_cancelled"),
        F.count_if(F.col("Diverted")).alias("_diverted"),
    )
    measures = agg.select(
        *keys,
        F.col("Flights").cast("double").alias("Flights"),
        ratio(F.col("_dep_on"), F.col("_flown")).alias("OnTimeDeparture"),
        ratio(F.col("_arr_on"), F.col("_flown")).alias("OnTimeArrival"),
        ratio(F.col("_cancelled"), F.col("Flights")).alias("CancellationRate"),
        ratio(F.col("_diverted"), F.col("Flights")).alias("DiversionRate"),
    )
    names = ["Flights", "OnTimeDeparture", "OnTimeArrival", "CancellationRate", "DiversionRate"]
    cards = measures.unpivot(keys, names, "Measure", "CY")
    j = prior_year(cards, ["Yr", "Mnth", "Measure"], {"CY": "PY"})
    return j.select("Measure", *keys, "CY", "PY", change(F.col("CY"), F.col("PY")).alias("YoY"))


def all_carriers_cancelled(star: DataFrame, by: list[str] | None = None, carriers: list[int] | None = None) -> DataFrame:
    """Each carrier's cancellations beside all carriers' in the same context.

    The all-carrier total is a window sum over the aggregated result, so the
    carrier filter is applied last and does not change the benchmark.
    """
    by = by or ["Yr", "Mnth"]
    agg = star.groupBy(*by, "CarrierID").agg(F.count_if(F.col("Cancelled")).alias("CancelledFlights"))
    agg = agg.withColumn("AllCarriersCancelled", F.sum("CancelledFlights").over(Window.partitionBy(*by)))
    if carriers is not None:
        agg = agg.where(F.col("CarrierID").isin(list(carriers)))
    return agg.select(
        *by,
        "CarrierID",
        "CancelledFlights",
        F.col("AllCarriersCancelled").cast("long"),
        ratio(F.col("CancelledFlights"), F.col("AllCarriersCancelled")).alias("CarrierShare"),
    )


def focus_vs_baseline(star: DataFrame, focus: int | None = None, by: list[str] | None = None) -> DataFrame:
    """On-time arrival share of a focus carrier beside the all-carrier baseline, in one pass."""
    by = by or ["Yr", "Mnth"]
    on = flown() & (F.abs("ArrDelay") <= 10)
    # flights are counted once, by carrier; the rest works on these few rows
    counts = materialize(star.groupBy(*by, "CarrierID").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(flown()).alias("_flown"), F.count_if(on).alias("_on")
    ), "carrier-months")
    if focus is None:
        busiest = counts.groupBy("CarrierID").agg(F.sum("_rows").alias("_rows")).orderBy(F.desc("_rows"), F.asc("CarrierID")).first()
        focus = None if busiest is None else busiest["CarrierID"]
    is_focus = F.col("CarrierID") == F.lit(focus)
    agg = counts.groupBy(*by).agg(
        F.sum(F.when(is_focus, F.col("_flown"))).alias("_f_flown"), F.sum(F.when(is_focus, F.col("_on"))).alias("_f_on"),
        F.sum("_flown").alias("_flown"), F.sum("_on").alias("_on"),
    )
    focus_share = ratio(F.col("_f_on"), F.col("_f_flown"))
    base = ratio(F.col("_on"), F.col("_flown"))
    return agg.select(*by, focus_share.alias("FocusShare"), base.alias("BaselineShare"), (focus_share - base).alias("Difference"))


def delay_attribution(star: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Minutes and share of the five recorded delay causes per group."""
    by = by or ["CarrierID", "Yr"]
    agg = star.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(k) for k, c in CAUSES.items()])
    total = sum((F.col(k) for k in CAUSES), F.lit(0)).cast("long")
    agg = agg.withColumn("TotalMinutes", total)
    long = agg.unpivot([*by, "TotalMinutes"], list(CAUSES), "Cause", "Minutes")
    return long.select(*by, "Cause", "Minutes", "TotalMinutes", ratio(F.col("Minutes"), F.col("TotalMinutes")).alias("Share"))


def delay_distribution(star: DataFrame, by: list[str] | None = None, column: str = "ArrDelay") -> DataFrame:
    """Box-and-whisker statistics per group over flown flights with a value.

    Exact interpolated quartiles.  Spark's ``percentile`` keeps a count per
    distinct value, and a smallint delay has at most 65,536 of them, so the
    state per group is bounded however many flights it holds.
    """
    by = by or ["OriginAirportID"]
    v = F.col(column).cast("double")
    rows = star.where(flown() & F.col(column).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Values"),
        F.min(v).alias("MinDelay"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(v).alias("MaxDelay"),
    )
    return agg.select(*by, "Values", "MinDelay", F.col("_q")[0].alias("Q1"), F.col("_q")[1].alias("Median"),
                      F.col("_q")[2].alias("Q3"), "MaxDelay")


def approx_delay_quartiles(star: DataFrame, by: list[str] | None = None, column: str = "ArrDelay",
                           accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's quantile sketch: rank error about ``1/accuracy`` of the group."""
    by = by or ["OriginAirportID"]
    v = F.col(column).cast("double")
    rows = star.where(flown() & F.col(column).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("Values"),
        F.min(v).alias("MinDelay"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(v).alias("MaxDelay"),
    )
    return agg.select(*by, "Values", "MinDelay", F.col("_q")[0].alias("Q1"), F.col("_q")[1].alias("Median"),
                      F.col("_q")[2].alias("Q3"), "MaxDelay")


ENTITY_KEYS = {
    "origin": ["OriginAirportID"],
    "carrier": ["CarrierID"],
    "route": ["OriginAirportID", "DestAirportID"],
}


def worst_performers(
    flights: DataFrame, entity: str = "origin", k: int = 10, min_flown: int = 1, airports: DataFrame | None = None
) -> DataFrame:
    """The ``k`` entities with the lowest on-time arrival share; rank 1 is the worst.

    A top-k: Spark keeps ``k`` rows per task and merges them, no full sort.  ``flights`` holds the
    code of each entity, or ``airports`` (AirportID, IATA) gives the origins' codes: then only the
    ``k`` rows of the result are joined.
    """
    keys = ENTITY_KEYS[entity]
    label = {"origin": "OriginIATA", "carrier": "CarrierIATA", "route": "OriginIATA"}[entity]
    code = F.max(label) if airports is None else F.lit(None).cast("string")
    agg = flights.groupBy(*keys).agg(code.alias("IATA"), *on_time_columns("ArrDelay"))
    agg = agg.withColumn("OnTimeShare", ratio(F.col("OnTimeFlights"), F.col("FlownFlights")))
    agg = agg.where((F.col("FlownFlights") >= min_flown) & F.col("OnTimeShare").isNotNull())
    top = agg.orderBy(F.asc("OnTimeShare"), *[F.asc(k_) for k_ in keys]).limit(k)
    w = Window.orderBy(F.asc("OnTimeShare"), *[F.asc(k_) for k_ in keys])
    if airports is not None:
        codes = airports.select(F.col("AirportID").alias("OriginAirportID"), "IATA")
        top = codes.join(F.broadcast(top.drop("IATA")), "OriginAirportID", "right")
    return top.select(F.row_number().over(w).cast("int").alias("Rank"), *keys, "IATA", "FlownFlights", "OnTimeShare")


def holiday_performance(star: DataFrame, holiday_days: DataFrame) -> DataFrame:
    """Volume, punctuality and cancellations on each holiday against other days."""
    h = F.broadcast(holiday_days.select("FlightDate", "HolidayName").where(F.col("HolidayName").isNotNull()))
    s = star.join(h, "FlightDate", "left").withColumn("DayType", F.coalesce("HolidayName", F.lit("Other days")))
    agg = s.groupBy("DayType").agg(
        F.count_distinct("FlightDate").alias("Days"),
        F.count(F.lit(1)).alias("Flights"),
        *on_time_columns("ArrDelay"),
        F.count_if(F.col("Cancelled")).alias("_cancelled"),
    )
    return agg.select(
        "DayType", "Days", "Flights",
        ratio(F.col("Flights"), F.col("Days")).alias("FlightsPerDay"),
        ratio(F.col("OnTimeFlights"), F.col("FlownFlights")).alias("OnTimeArrivalShare"),
        ratio(F.col("_cancelled"), F.col("Flights")).alias("CancellationRate"),
    )


def monthly_operations_report(star: DataFrame) -> DataFrame:
    """One row per carrier and month with every headline measure, from one aggregation."""
    keys = ["Yr", "Mnth", "CarrierID"]
    causes = [F.coalesce(F.sum(c), F.lit(0)).alias(f"_{k}") for k, c in CAUSES.items()]
    agg = star.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.max("AirlineName").alias("AirlineName"),
        F.count_if(flown()).alias("_flown"),
        F.count_if(flown() & (F.abs("DepDelay") <= 10)).alias("_dep_on"),
        F.count_if(flown() & (F.abs("ArrDelay") <= 10)).alias("_arr_on"),
        F.count_if(F.col("Cancelled")).alias("_cancelled"),
        F.count_if(F.col("Diverted")).alias("_diverted"),
        *causes,
    )
    total = sum((F.col(f"_{k}") for k in CAUSES), F.lit(0))
    j = prior_year(agg, keys, {"Flights": "FlightsPY"})
    return j.select(
        *keys, "AirlineName", "Flights", "FlightsPY",
        change(F.col("Flights"), F.col("FlightsPY")).alias("YoYPct"),
        ratio(F.col("_dep_on"), F.col("_flown")).alias("OnTimeDeparture"),
        ratio(F.col("_arr_on"), F.col("_flown")).alias("OnTimeArrival"),
        ratio(F.col("_cancelled"), F.col("Flights")).alias("CancellationRate"),
        ratio(F.col("_diverted"), F.col("Flights")).alias("DiversionRate"),
        ratio(F.col("_LateAircraft"), total).alias("LateAircraftShare"),
    )


def airport_scorecard(star: DataFrame) -> DataFrame:
    """Per origin airport: volume, punctuality both ways, disruption rates, median delay, rank."""
    key = "OriginAirportID"
    flown_delay = F.when(flown(), F.col("ArrDelay").cast("double"))
    agg = star.groupBy(key).agg(
        F.max("OriginIATA").alias("IATA"),
        F.count(F.lit(1)).alias("Flights"),
        F.count_if(flown()).alias("_flown"),
        F.count_if(flown() & (F.abs("DepDelay") <= 10)).alias("_dep_on"),
        F.count_if(flown() & (F.abs("ArrDelay") <= 10)).alias("_arr_on"),
        F.count_if(F.col("Cancelled")).alias("_cancelled"),
        F.count_if(F.col("Diverted")).alias("_diverted"),
        F.percentile(flown_delay, 0.5).alias("MedianArrDelay"),
    )
    out = agg.select(
        key, "IATA", "Flights",
        ratio(F.col("_dep_on"), F.col("_flown")).alias("OnTimeDeparture"),
        ratio(F.col("_arr_on"), F.col("_flown")).alias("OnTimeArrival"),
        ratio(F.col("_cancelled"), F.col("Flights")).alias("CancellationRate"),
        ratio(F.col("_diverted"), F.col("Flights")).alias("DiversionRate"),
        "MedianArrDelay",
    )
    # One row per airport: the ranking window holds airports, not flights.
    w = Window.orderBy(F.asc_nulls_last("OnTimeArrival"), F.asc(key))
    return out.withColumn("ArrivalRank", F.row_number().over(w).cast("int"))


def merger_reliability(star: DataFrame, family: DataFrame) -> DataFrame:
    """Reliability per airline family and year; merged carriers count under the survivor."""
    s = star.join(F.broadcast(family), "CarrierID", "left").withColumn(
        "FamilyID", F.coalesce(F.col("FamilyID"), F.col("CarrierID"))
    )
    agg = s.groupBy("FamilyID", "Yr").agg(
        F.count(F.lit(1)).alias("Flights"),
        *on_time_columns("ArrDelay"),
        F.count_if(F.col("Cancelled")).alias("_cancelled"),
        F.count_distinct("CarrierID").alias("Members"),
    )
    return agg.select(
        F.col("FamilyID").cast("int"), "Yr", "Flights",
        ratio(F.col("OnTimeFlights"), F.col("FlownFlights")).alias("OnTimeArrivalShare"),
        ratio(F.col("_cancelled"), F.col("Flights")).alias("CancellationRate"),
        "Members",
    )


def shock_timeline(fact: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Monthly network volume against a year earlier, with runs of shock months.

    After the first aggregation there is one row per month, so the run-length
    windows work on a series bounded by the calendar.
    """
    m = fact.groupBy(
        F.year("FlightDate").cast("smallint").alias("Yr"), F.month("FlightDate").cast("smallint").alias("Mnth")
    ).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.count_if(flown()).alias("Flown"),
        F.count_if(F.col("Cancelled")).alias("_cancelled"),
    )
    j = prior_year(m, ["Yr", "Mnth"], {"Flights": "FlightsPY"})
    j = j.withColumn("Ratio", ratio(F.col("Flights"), F.col("FlightsPY")))
    j = j.withColumn("IsShock", F.coalesce(F.col("Ratio") < threshold, F.lit(False)))
    j = j.withColumn("_idx", F.col("Yr").cast("int") * 12 + F.col("Mnth").cast("int"))
    shocks = j.where("IsShock").withColumn("_run", F.col("_idx") - F.row_number().over(Window.orderBy("_idx")))
    shocks = shocks.withColumn("MonthsInShock", F.row_number().over(Window.partitionBy("_run").orderBy("_idx")))
    j = j.join(shocks.select("_idx", "MonthsInShock"), "_idx", "left")
    return j.select(
        "Yr", "Mnth", "Flights", "Flown", "FlightsPY", "Ratio", "IsShock",
        F.coalesce(F.col("MonthsInShock"), F.lit(0)).cast("int").alias("MonthsInShock"),
        ratio(F.col("_cancelled"), F.col("Flights")).alias("CancellationRate"),
    )


def delay_concentration(fact: DataFrame) -> DataFrame:
    """Origin airports ranked by positive arrival-delay minutes, with cumulative share."""
    agg = fact.groupBy("OriginAirportID").agg(
        F.coalesce(F.sum(F.when(F.col("ArrDelay") > 0, F.col("ArrDelay").cast("long"))), F.lit(0)).alias("DelayMinutes")
    )
    # One row per airport from here on: the ranking windows hold airports, not flights.
    order = Window.orderBy(F.desc("DelayMinutes"), F.asc("OriginAirportID"))
    total = F.sum("DelayMinutes").over(Window.partitionBy())
    running = F.sum("DelayMinutes").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return agg.select(
        F.row_number().over(order).cast("int").alias("Rank"),
        "OriginAirportID",
        F.col("DelayMinutes").cast("long"),
        ratio(F.col("DelayMinutes"), total).alias("Share"),
        ratio(running, total).alias("CumulativeShare"),
    )


def cause_coverage(fact: DataFrame) -> DataFrame:
    """Per month, late arrivals with a usable, zero-filled or missing cause breakdown.

    ``Mismatched`` counts rows with any cause recorded (not all NULL) whose
    causes, NULL as 0, do not add up to the arrival delay.
    """
    late = fact.where(flown() & (F.col("ArrDelay") >= 15))
    cols = [F.col(c) for c in CAUSES.values()]
    any_pos = F.greatest(*[F.coalesce(c, F.lit(0)) for c in cols]) > 0
    all_zero = F.lit(True)
    all_null = F.lit(True)
    for c in cols:
        all_zero = all_zero & c.isNotNull() & (c == 0)
        all_null = all_null & c.isNull()
    total = sum((F.coalesce(c.cast("int"), F.lit(0)) for c in cols), F.lit(0))
    return late.groupBy("FlightMonth").agg(
        F.count(F.lit(1)).alias("LateArrivals"),
        F.count_if(any_pos).alias("WithCauses"),
        F.count_if(all_zero).alias("ZeroFilled"),
        F.count_if(all_null).alias("Missing"),
        F.count_if(~any_pos & ~all_zero & ~all_null).alias("Other"),
        F.count_if(any_pos & (total != F.col("ArrDelay"))).alias("Mismatched"),
    )


def top_delayed_routes(fact: DataFrame, k: int = 20, min_flights: int = 30) -> DataFrame:
    """The ``k`` routes with the greatest mean arrival delay among well-flown routes."""
    rows = fact.where(flown() & F.col("ArrDelay").isNotNull())
    agg = rows.groupBy("OriginAirportID", "DestAirportID").agg(
        F.count(F.lit(1)).alias("Flights"), F.avg(F.col("ArrDelay").cast("double")).alias("MeanArrDelay")
    ).where(F.col("Flights") >= min_flights)
    order = [F.desc("MeanArrDelay"), F.asc("OriginAirportID"), F.asc("DestAirportID")]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"), "OriginAirportID",
                      "DestAirportID", "Flights", "MeanArrDelay")


def disrupted_flights(fact: DataFrame) -> DataFrame:
    """Cancelled, diverted and cause-coded flights with their category (first match)."""
    coded = F.lit(False)
    for c in CAUSES.values():
        coded = coded | F.col(c).isNotNull()
    cat = (
        F.when(F.col("Cancelled"), F.lit("cancelled"))
        .when(F.col("Diverted"), F.lit("diverted"))
        .when(coded, F.lit("cause coded"))
    )
    out = fact.withColumn("Category", cat).where(F.col("Category").isNotNull())
    return out.select(
        "FlightKey", "FlightDate", "CarrierID", "OriginAirportID", "Category",
        F.when(F.col("Category") == "cancelled", F.col("CancellationCode")).alias("CancellationCode"),
    )


def kpi_card(star: DataFrame, measure: Column, by: list[str] | None = None, name: str = "Value") -> DataFrame:
    """Current value, the same period a year earlier and the change, for any aggregate measure.

    ``measure`` is an aggregate ``Column`` (measures compose: a ratio of two
    counts is one measure).  Periods are (Yr, Mnth) plus ``by``.
    """
    keys = ["Yr", "Mnth", *(by or [])]
    cy = star.groupBy(*keys).agg(measure.alias("CY"))
    j = prior_year(cy, keys, {"CY": "PY"})
    return j.select(*keys, F.lit(name).alias("Measure"), "CY", "PY", change(F.col("CY"), F.col("PY")).alias("YoY"))

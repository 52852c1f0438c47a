"""Rolling-year profiles of airports, answered from stored monthly summaries.

A month is summarised once per airport: the number of arrivals, a quantile sketch of their delays
and a distinct-count sketch of the aircraft.  Sketches of several months can be merged, so that any
window of months is answered without its flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import materialize, read_or_empty, replace_partitions, shared_scratch

SUMMARY = "OriginAirportID int, Arrivals long, Delays binary, Tails binary, FlightMonth int"

#: Sizes of the sketches: ranks within about half a percent, tails within about one.
DELAY_K, TAIL_BITS = 800, 14


def add_summaries(spark: SparkSession, fact: DataFrame, summaries: str, months: list[int] | None = None) -> None:
    """Summarise months of the fact that have no summary yet, or exactly ``months``, replacing theirs.

    Only flights of these months are read.  A month without arrivals is stored as one row without an airport.
    """
    if months is None:
        known = [r.FlightMonth for r in read_or_empty(spark, summaries, SUMMARY).select("FlightMonth").distinct().collect()]
        months = [r.FlightMonth for r in fact.select("FlightMonth").distinct().collect() if r.FlightMonth not in known]
    rows = fact.where(F.col("FlightMonth").isin(months))
    summed = rows.where("Cancelled = false and ArrDelay is not null").groupBy("OriginAirportID", "FlightMonth").agg(
        F.count("*").alias("Arrivals"), F.kll_sketch_agg_bigint(F.col("ArrDelay").cast("long"), DELAY_K).alias("Delays"),
        F.hll_sketch_agg("TailNumber", TAIL_BITS).alias("Tails"),
    )
    marks = spark.createDataFrame([(None, 0, None, None, m) for m in months], SUMMARY)
    if months:
        replace_partitions(summed.select(*marks.columns).unionByName(marks), summaries, "FlightMonth")


def rolling_years(summaries: DataFrame) -> DataFrame:
    """Per airport and end month, arrivals, delay quantiles and active tails of the twelve months up to it.

    Each summary goes to the end months of the twelve windows that hold it, as far as they are stored.
    """
    ends = summaries.select(F.col("FlightMonth").alias("EndMonth")).distinct()
    ends = ends.withColumn("_end", F.expr("EndMonth div 100 * 12 + EndMonth % 100"))
    month = F.expr("FlightMonth div 100 * 12 + FlightMonth % 100")
    spread = summaries.where("Arrivals > 0").withColumn("_end", F.explode(F.sequence(month, month + 11)))
    merged = spread.join(F.broadcast(ends), "_end").groupBy("OriginAirportID", "EndMonth").agg(
        F.sum("Arrivals").alias("Values"), F.kll_merge_agg_bigint("Delays", DELAY_K).alias("_delays"), F.hll_union_agg("Tails").alias("_tails")
    )
    quantile = {name: F.kll_sketch_get_quantile_bigint("_delays", F.lit(p)).cast("double").alias(name) for name, p in (("MedianDelay", 0.5), ("P90Delay", 0.9))}
    return merged.select("OriginAirportID", "EndMonth", "Values", *quantile.values(), F.hll_sketch_estimate("_tails").cast("double").alias("ActiveTails"))


def rolling_year_job(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Bring the stored summaries up to date with the loaded fact, then answer every window from them."""
    from contrail.plans.reports import loaded_fact

    summaries = summaries or shared_scratch(spark, "airport-months")
    add_summaries(spark, loaded_fact(spark, root), summaries)
    return materialize(rolling_years(read_or_empty(spark, summaries, SUMMARY)), "rolling-years")

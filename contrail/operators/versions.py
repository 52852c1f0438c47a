"""Flights beside the airport version of their day, and differences between two versions of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import FACT_COLUMNS
from contrail.sources.tables import materialize

#: Parts of a month that are fingerprinted by themselves.
BUCKETS = 1024


def flight_airport_history(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each flight with the code and city name that its airports had on its day.

    ``versions`` (:func:`~contrail.operators.dimensions.airport_history_scd2`) holds at most one
    version of an airport for a day, so that no flight is repeated; without one the columns are NULL.
    They are matched by airport with a range of dates on top.  The stored versions are small enough
    to be broadcast; beyond the planner's limit it sorts both sides, and adaptive execution splits hubs.
    """
    versions = materialize(versions, "airport-versions")
    out = fact.select("FlightKey", "FlightDate", "OriginAirportID", "DestAirportID")
    for role in ("Origin", "Dest"):
        valid = versions.select(
            F.col("AirportID").alias("_id"), F.col("ValidFrom").alias("_from"), F.col("ValidTo").alias("_to"),
            *[F.col(c).alias(f"{role}{c}") for c in ("VersionNo", "IATA", "CityName")],
        )
        on_day = (F.col("FlightDate") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("FlightDate") <= F.col("_to")))
        out = out.join(valid, (F.col(f"{role}AirportID") == F.col("_id")) & on_day, "left").drop("_id", "_from", "_to")
    return out.select(
        "FlightKey", "FlightDate", *[f"{role}{c}" for role in ("Origin", "Dest") for c in ("AirportID", "VersionNo", "IATA", "CityName")]
    )


def _bucket() -> Column:
    return F.pmod(F.xxhash64("FlightKey"), F.lit(BUCKETS)).alias("_bucket")


def _fingerprints(fact: DataFrame, name: str) -> DataFrame:
    """Per month and bucket: rows, and two sums that depend on every value of every row."""
    whole = [F.col(c) for c in FACT_COLUMNS]
    digests = [F.xxhash64(F.lit(seed), *whole, *[c.isNull() for c in whole]) for seed in (1, 2)]
    sums = F.struct(F.count("*").alias("n"), *[F.sum(d.cast("decimal(19,0)")).alias(f"s{k}") for k, d in enumerate(digests)])
    return fact.groupBy(F.coalesce("FlightMonth", F.lit(0)).alias("_month"), _bucket()).agg(sums.alias(name))


def fact_version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Flights added, removed or changed between two versions of the fact, repeats counted.

    Equal rows cancel out one for one.  A key with exactly one row left on each side is ``changed``
    and names the columns that differ; other rows are ``removed`` or ``added``.  Versions are first
    compared by fingerprints of small parts, so that only parts that differ are shuffled whole.
    """
    parts = _fingerprints(old, "_old").join(_fingerprints(new, "_new"), ["_month", "_bucket"], "full")
    parts = materialize(parts.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_month", "_bucket"), "different-parts")
    months = [r["_month"] for r in parts.select("_month").distinct().collect()]

    def different(fact: DataFrame, sign: int) -> DataFrame:
        month = F.coalesce("FlightMonth", F.lit(0))
        rows = fact.where(F.col("FlightMonth").isin(months) | (F.col("FlightMonth").isNull() & F.lit(0 in months)))
        rows = rows.select(*FACT_COLUMNS, month.alias("_month"), _bucket()).join(parts, ["_month", "_bucket"], "left_semi")
        return rows.select(*FACT_COLUMNS, F.lit(sign).alias("_sign"))

    both = different(old, -1).unionByName(different(new, 1))
    left = materialize(both.groupBy(*FACT_COLUMNS).agg(F.sum("_sign").alias("_n")).where("_n <> 0"), "different-flights")
    row = F.struct(*FACT_COLUMNS)
    sides = left.groupBy("FlightKey").agg(
        F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("olds"), F.sum(F.greatest("_n", F.lit(0))).alias("news"),
        F.max(F.when(F.col("_n") < 0, row)).alias("old"), F.max(F.when(F.col("_n") > 0, row)).alias("new"),
    )
    names = F.concat_ws(", ", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in FACT_COLUMNS])
    one_each = (F.col("olds") == 1) & (F.col("news") == 1)
    changed = sides.where(one_each).select("FlightKey", "new.FlightMonth", F.lit("changed").alias("Change"), names.alias("ChangedColumns"))
    others = left.join(sides.where(one_each).select("FlightKey"), "FlightKey", "left_anti").select(
        "FlightKey", "FlightMonth", F.when(F.col("_n") < 0, "removed").otherwise("added").alias("Change"),
        F.lit(None).cast("string").alias("ChangedColumns"), F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy"),
    )
    return changed.unionByName(others.drop("_copy"))

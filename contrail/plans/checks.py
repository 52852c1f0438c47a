"""Typing, data-quality and profiling jobs over a data folder's staged rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import as_count, as_flag, as_minutes, flight_key, is_data_row, real_date, yyyymm
from contrail.operators import dimensions as dims
from contrail.operators import fact as fact_ops
from contrail.operators import profiling as prof
from contrail.operators import quality as qa
from contrail.plans.reports import carrier_registry, staged_rows
from contrail.schemas import COUNT_COLUMNS, FACT_COLUMNS, FLAG_COLUMNS, MINUTE_COLUMNS, STAGED_COLUMNS
from contrail.sources.staged import month_batch, with_file_month
from contrail.sources.tables import materialize, replace_table, shared_scratch

# Default quarantine time of the checks that stamp rows, so reruns compare equal.
DEFAULT_AT = _dt.datetime(2007, 4, 1, 0, 0, 0)


def fact_build(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    return fact_ops.fact_flight_build(staged_rows(spark, root), year, month)


def flight_keys_table(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.flight_keys(staged_rows(spark, root))


def clock_times_table(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.clock_times(staged_rows(spark, root))


def measure_casting_table(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.measure_casting(staged_rows(spark, root))


def tail_sentinels_table(spark: SparkSession, root: str) -> DataFrame:
    return fact_ops.tail_sentinels(staged_rows(spark, root))


def batch_precheck_report(spark: SparkSession, root: str, year: int = 2004, month: int = 2) -> DataFrame:
    """The summary of a month's batch; raises when nothing in it can load."""
    return qa.check_batch(month_batch(staged_rows(spark, root), year, month), year, month)


def primary_key_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.check_primary_key(fact_build(spark, root))


def null_and_length_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.null_and_length_check(fact_build(spark, root), staged_rows(spark, root))


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose references miss the calendar, the seeded carriers or the airports."""
    staged = staged_rows(spark, root)
    fact = fact_build(spark, root)
    dim_date = dims.dim_date_build(staged)
    airports = dims.airport_candidates(staged.where(is_data_row())).select("AirportID")
    seed = dims.dim_carrier_seed(carrier_registry(spark, root))
    refs = {
        "date": ("FlightDate", dim_date, "FlightDate"),
        "carrier": ("CarrierID", seed, "CarrierID"),
        "origin": ("OriginAirportID", airports, "AirportID"),
        "destination": ("DestAirportID", airports, "AirportID"),
    }
    return qa.check_foreign_keys(fact, refs)


def conversion_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw values present and lost per converted fact column, over the rows the fact keeps."""
    rows = staged_rows(spark, root).where(is_data_row()).where(real_date("FlightDate").isNotNull())
    return qa.conversion_audit(rows, qa.fact_conversions())


def integral_measures_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.integral_measures_check(staged_rows(spark, root).where(is_data_row()))


def strict_cast_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.strict_cast_failures(staged_rows(spark, root).where(is_data_row()))


def wheel_time_quarantine_report(spark: SparkSession, root: str, at: _dt.datetime = DEFAULT_AT) -> DataFrame:
    fact = fact_ops.fact_flight_build(staged_rows(spark, root), keep=["WheelsOff", "WheelsOn"])
    return qa.wheel_time_quarantine(fact, at)


def column_ranges_report(spark: SparkSession, root: str) -> DataFrame:
    fact = fact_build(spark, root)
    skip = {"FlightKey", "TailNumber", *FLAG_COLUMNS}
    return prof.column_ranges(fact, [c for c in FACT_COLUMNS if c not in skip])


def candidate_key_report(spark: SparkSession, root: str) -> DataFrame:
    rows = staged_rows(spark, root).where(is_data_row()).where(real_date("FlightDate").isNotNull())
    natural4 = ["FlightDate", "DOT_ID_Reporting_Airline", "Flight_Number_Reporting_Airline", "OriginAirportID"]
    candidates = {
        "natural5": natural4 + ["CRSDepTime"],
        "natural4": natural4,
        "tail_time": ["FlightDate", "Tail_Number", "CRSDepTime"],
        "route_flight": natural4 + ["DestAirportID"],
        "whole_row": STAGED_COLUMNS,
    }
    return prof.distinct_counts(rows, candidates)


def value_frequencies_report(spark: SparkSession, root: str) -> DataFrame:
    rows = staged_rows(spark, root).where(is_data_row())
    div_cols = ["Diverted", "DivAirportLandings", "DivReachedDest", "DivActualElapsedTime", "DivArrDelay", "DivDistance"]
    exprs = {
        "Cancelled": F.col("Cancelled"),
        "CancellationCode": F.col("CancellationCode"),
        "Flights": F.col("Flights"),
        "tail_length": F.length(F.rtrim("Tail_Number")),
        "diversion": F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("NULL")) for c in div_cols]),
    }
    return prof.value_counts(rows, exprs)


def airport_version_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.airport_version_fanout(staged_rows(spark, root))


def airport_id_from_seq_report(spark: SparkSession, root: str) -> DataFrame:
    return dims.airport_id_from_seq(staged_rows(spark, root))


def approx_distinct_report(spark: SparkSession, root: str) -> DataFrame:
    return prof.approx_distinct_profile(staged_rows(spark, root))


def preview_rows_report(spark: SparkSession, root: str, n: int = 5, distinct: bool = False) -> DataFrame:
    cols = ["FlightKey", "FlightDate", "TailNumber", "DepDelay", "ArrDelay"]
    return prof.preview(fact_build(spark, root), n, cols, distinct)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return prof.late_rows_by_file(staged_rows(spark, root))


def carrier_code_reuse_report(spark: SparkSession, root: str) -> DataFrame:
    return prof.carrier_code_reuse(staged_rows(spark, root), carrier_registry(spark, root))


# ---------------------------------------------------------------- quarantine

#: Reasons that quarantine a row beside its place in the fact.
LOADED_ANYWAY = ["unknown tail", "unparseable measure"]


def routed_rows(staged: DataFrame) -> DataFrame:
    """Every staged row with the first load rule that it fails, ``FailedRule``, and its flight key.

    Rows that fail only the tail or measure rules still load.  The
    duplicate rule counts keys per file month with an aggregation joined back,
    so a heavily repeated key is counted map-side.
    """
    year_ok = F.col("Year").rlike("^[0-9]{4}$")
    rows = with_file_month(staged).withColumn("_date", real_date("FlightDate"))
    rows = rows.withColumn("_key", F.when(F.col("_date").isNotNull(), flight_key("_date")))
    late = F.col("FileMonth").isNull() | (yyyymm("_date") != F.col("FileMonth"))
    passing = rows.where(year_ok & F.col("_date").isNotNull() & ~late).select("FileMonth", "_key")
    dups = passing.groupBy("FileMonth", "_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Written first, so the join sees the real size of the repeated keys: broadcast when
    # small, a sort-merge join otherwise; the wide raw rows are not shuffled for a few keys.
    dups = materialize(dups.select("FileMonth", "_key", F.lit(True).alias("_dup")), "repeated-keys")
    rows = rows.join(dups, ["FileMonth", "_key"], "left")
    unknown = F.upper(F.rtrim("Tail_Number")) == "UNKNOW"
    bad_measure = F.lit(False)
    for c in MINUTE_COLUMNS:
        bad_measure = bad_measure | (F.col(c).isNotNull() & as_minutes(c).isNull())
    for c in COUNT_COLUMNS:
        bad_measure = bad_measure | (F.col(c).isNotNull() & as_count(c).isNull())
    for c in FLAG_COLUMNS:
        bad_measure = bad_measure | (F.col(c).isNotNull() & as_flag(c).isNull())
    rule = (
        F.when(F.col("Year").isNull() | ~year_ok, F.lit("not a data row"))
        .when(F.col("_date").isNull(), F.lit("unparseable FlightDate"))
        .when(late, F.lit("outside file month"))
        .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate key"))
        .when(F.coalesce(unknown, F.lit(False)), F.lit("unknown tail"))
        .when(bad_measure, F.lit("unparseable measure"))
    )
    return rows.withColumn("FailedRule", rule)


def quarantine_routing(staged: DataFrame) -> DataFrame:
    """The staged rows that fail a load rule, with their first failing reason; see :func:`routed_rows`."""
    out = routed_rows(staged).where(F.col("FailedRule").isNotNull())
    payload = F.to_json(F.struct(*[F.col(c) for c in STAGED_COLUMNS]), {"ignoreNullFields": "true"})
    return out.select(
        "SourceFile",
        "FailedRule",
        F.col("FailedRule").isin(*LOADED_ANYWAY).alias("InFact"),
        F.col("_key").alias("FlightKey"),
        payload.alias("RowData"),
    )


def quarantine_routing_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write every failing row to the quarantine and every row that may load to the fact; returns the quarantine."""
    warehouse = warehouse or shared_scratch(spark, "warehouse")
    staged = staged_rows(spark, root)
    may_load = routed_rows(staged).where(F.col("FailedRule").isNull() | F.col("FailedRule").isin(*LOADED_ANYWAY))
    replace_table(fact_ops.fact_flight_build(may_load), f"{warehouse}/fact_flight", ["FlightMonth"])
    replace_table(quarantine_routing(staged), f"{warehouse}/quarantine")
    return spark.read.parquet(f"{warehouse}/quarantine")


def quarantine_replay(quarantined: DataFrame, fact: DataFrame) -> DataFrame:
    """Repair quarantined date failures and late rows, and pick those the fact lacks.

    The raw row is restored from its JSON payload (an exact round trip of the
    staged columns), a ``/`` in the date becomes ``-``, and the row is typed
    like any other.  A row replays when its key is absent from its own month;
    one row per key and month replays, a late row before one with a repaired date,
    so a second replay adds nothing.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(c, StringType()) for c in STAGED_COLUMNS])
    q = quarantined.where(F.col("FailedRule").isin("unparseable FlightDate", "outside file month"))
    raw = q.select("FailedRule", "RowData", F.from_json("RowData", schema).alias("_r")).select("FailedRule", "RowData", "_r.*")
    raw = raw.withColumn(
        "FlightDate",
        F.when(F.col("FailedRule") == "unparseable FlightDate", F.regexp_replace("FlightDate", "/", "-")).otherwise(F.col("FlightDate")),
    )
    typed = fact_ops.fact_flight_build(raw, keep=["FailedRule", "RowData"])
    stored = fact.select("FlightKey", "FlightMonth").distinct()
    fresh = typed.join(stored, ["FlightKey", "FlightMonth"], "left_anti")
    order = ["_repaired", "RowData"]
    rest = [c for c in fresh.columns if c not in ("FlightKey", "FlightMonth", "RowData")]
    fresh = fresh.withColumn("_repaired", F.col("FailedRule") == "unparseable FlightDate")
    first = fresh.groupBy("FlightKey", "FlightMonth").agg(F.min(F.struct(*order, *rest)).alias("_m"))
    return first.select("FlightKey", "FlightMonth", "_m.*").drop("_repaired")


def json_lines(fact: DataFrame) -> DataFrame:
    """Each fact row as a JSON object; NULL fields are left out, dates are ``yyyy-MM-dd``."""
    return fact.select("FlightKey", F.to_json(F.struct(*fact.columns), {"ignoreNullFields": "true"}).alias("Json"))


def json_export_job(spark: SparkSession, root: str, year: int | None = None, month: int | None = None,
                    folder: str | None = None) -> DataFrame:
    """Write fact rows as JSON lines (NULL fields left out) and read back what was written."""
    from contrail.sources.tables import export_json

    out = folder or shared_scratch(spark, "json")
    export_json(fact_build(spark, root, year, month), out)
    text = spark.read.text(out)
    return text.select(F.get_json_object("value", "$.FlightKey").cast("long").alias("FlightKey"), F.col("value").alias("Json"))


def wheel_time_quarantine_job(spark: SparkSession, root: str, at: _dt.datetime = DEFAULT_AT,
                              quarantine: str | None = None) -> DataFrame:
    """Append unparseable wheel-time rows to a quarantine table (a fresh one by default)."""
    from contrail.plans.migration import append_quarantine

    return append_quarantine(spark, wheel_time_quarantine_report(spark, root, at), quarantine or shared_scratch(spark, "bad-rows"))

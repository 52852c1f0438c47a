"""Data-quality checks that return their violations as DataFrames.

Parquet declares no keys, so the constraints a database would enforce run as
jobs; the loader refuses a batch before writing when any of them reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import materialize
from contrail.functions import as_count, as_flag, as_int, as_minutes, clock_minutes, is_data_row, read_decimal, real_date
from contrail.operators.dimensions import stack_roles
from contrail.schemas import CLOCK_COLUMNS, COUNT_COLUMNS, FACT_COLUMNS, FLAG_COLUMNS, MINUTE_COLUMNS


def batch_precheck(batch: DataFrame, year: int, month: int) -> DataFrame:
    """One row describing a month's batch, with error 50002 (no real date) or 50001 (none in the month)."""
    d = real_date("FlightDate")
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    in_month = (d >= start) & (d < F.add_months(start, 1))
    agg = batch.where(is_data_row()).agg(
        F.count(F.lit(1)).alias("BatchRows"),
        F.count(d).alias("DatedRows"),
        F.min(d).alias("MinDate"),
        F.max(d).alias("MaxDate"),
        F.count_if(in_month).alias("InMonthRows"),
    )
    code = F.when(F.col("DatedRows") == 0, F.lit(50002)).when(F.col("InMonthRows") == 0, F.lit(50001))
    return agg.withColumn("ErrorCode", code.cast("int"))


def check_primary_key(batch_fact: DataFrame, stored: DataFrame | None = None, key: str = "FlightKey") -> DataFrame:
    """Keys occurring more than once in the batch, or once and already stored.

    ``DistinctVersions`` counts distinct full rows per key: exact repeats give 1.
    Keys are counted alone first; whole rows are compared only for those that repeat.
    """
    found = batch_fact.groupBy(key).agg(F.count(F.lit(1)).alias("Occurrences"))
    if stored is None:
        found = found.withColumn("StoredRows", F.lit(0).cast("long"))
    else:
        stored_counts = stored.groupBy(key).agg(F.count(F.lit(1)).alias("StoredRows"))
        found = found.join(stored_counts, key, "left").withColumn("StoredRows", F.coalesce("StoredRows", F.lit(0)).cast("long"))
    found = materialize(found.where((F.col("Occurrences") > 1) | (F.col("StoredRows") > 0)), "repeated-keys")
    repeated = found.where(F.col("Occurrences") > 1).select(F.col(key).alias("_key"))
    rows = batch_fact.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = rows.distinct().groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_versions"))
    out = found.join(versions, F.col(key).eqNullSafe(F.col("_key")), "left")
    return out.select(key, "Occurrences", F.coalesce("_versions", F.lit(1)).cast("long").alias("DistinctVersions"), "StoredRows")


def check_columns(rules: list[tuple[str, str, str, Column, DataFrame]]) -> DataFrame:
    """Counts rule violations; each rule is (table, column, rule, violation predicate, rows)."""
    parts = []
    for table, column, rule, bad, rows in rules:
        parts.append(rows.agg(F.count_if(bad).alias("Violations")).select(
            F.lit(table).alias("TableName"), F.lit(column).alias("ColumnName"), F.lit(rule).alias("Rule"), "Violations"
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_and_length_check(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """NULLs in required fact columns and text longer than the declared widths, in two scans.

    All fact rules are counted in one aggregation, all airport rules in another
    over the stacked origin and destination groups; the wide results are then
    unpivoted into one row per rule.
    """
    fact_rules = {f"fact_flight|{c}|not_null": F.col(c).isNull() for c in
                  ["FlightKey", "FlightDate", "CarrierID", "OriginAirportID", "DestAirportID"]}
    fact_rules["fact_flight|TailNumber|max_length"] = F.length("TailNumber") > 10
    a = fact.agg(*[F.count_if(p).alias(n) for n, p in fact_rules.items()])
    airports = stack_roles(staged.where(is_data_row()), ["", "CityName", "StateName"])
    air_rules = {
        "dim_airport|IATA|max_length": F.length("Code") > 5,
        "dim_airport|CityName|max_length": F.length("CityName") > 50,
        "dim_airport|StateName|max_length": F.length("StateName") > 30,
    }
    b = airports.agg(*[F.count_if(p).alias(n) for n, p in air_rules.items()])
    long = a.unpivot([], list(fact_rules), "_rule", "Violations").unionByName(
        b.unpivot([], list(air_rules), "_rule", "Violations")
    )
    parts = F.split("_rule", r"\|")
    return long.select(parts[0].alias("TableName"), parts[1].alias("ColumnName"), parts[2].alias("Rule"),
                       F.col("Violations").cast("long"))


def check_foreign_keys(fact: DataFrame, refs: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose reference has no dimension row, per reference kind and missing value.

    ``refs`` maps a kind to (fact column, dimension, dimension key).  One scan reduces
    the fact to counts per kind and distinct value, and one ``left_anti`` join finds the
    missing ones; a NULL value is always missing.
    """

    def pair(kind: str, column: str) -> list[Column]:
        return [F.lit(kind).alias("Reference"), F.col(column).cast("string").alias("KeyValue")]

    used = fact.select(F.inline(F.array(*[F.struct(*pair(kind, col)) for kind, (col, _, _) in refs.items()])))
    counts = used.groupBy("Reference", "KeyValue").agg(F.count(F.lit(1)).alias("Rows"))
    known = reduce(DataFrame.unionByName, [dim.select(*pair(kind, key)) for kind, (_, dim, key) in refs.items()])
    return counts.join(known, ["Reference", "KeyValue"], "left_anti")


def conversion_audit(rows: DataFrame, pairs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Per converted column, raw values present and those lost in conversion, in one scan.

    ``pairs`` maps the converted column to (raw column, converted expression).
    """
    aggs = []
    for name, (raw, conv) in pairs.items():
        present = F.col(raw).isNotNull()
        aggs += [F.count_if(present).alias(f"{name}|p"), F.count_if(present & conv.isNull()).alias(f"{name}|f")]
    wide = rows.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(n).alias("FactColumn"), F.lit(raw).alias("RawColumn"),
                 F.col(f"`{n}|p`").alias("RawPresent"), F.col(f"`{n}|f`").alias("Failed"))
        for n, (raw, _) in pairs.items()
    ]))
    return wide.select(stacked)


def fact_conversions() -> dict[str, tuple[str, Column]]:
    """Every converted fact column with its raw source and conversion."""
    out: dict[str, tuple[str, Column]] = {}
    for name, raw in CLOCK_COLUMNS.items():
        out[name] = (raw, clock_minutes(raw))
    for name in FACT_COLUMNS:
        if name in MINUTE_COLUMNS:
            out[name] = (name, as_minutes(name))
        elif name in COUNT_COLUMNS:
            out[name] = (name, as_count(name))
        elif name in FLAG_COLUMNS:
            out[name] = (name, as_flag(name))
    return out


def integral_measures_check(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per measure: readable values, those with a fractional part, and the least such text."""
    columns = columns or MINUTE_COLUMNS
    aggs = []
    for c in columns:
        d = read_decimal(c)
        frac = d.isNotNull() & (d != F.floor(d))
        aggs += [F.count(d).alias(f"{c}|r"), F.count_if(frac).alias(f"{c}|f"), F.min(F.when(frac, F.col(c))).alias(f"{c}|e")]
    wide = rows.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.col(f"`{c}|r`").alias("Readable"), F.col(f"`{c}|f`").alias("Fractional"),
                 F.col(f"`{c}|e`").alias("Example"))
        for c in columns
    ])))


def strict_conversions() -> dict[str, Column]:
    """Raw columns of a strict load and their typed values: NULL where the raw value isn't NULL is a failure."""
    typed: dict[str, Column] = {"FlightDate": real_date("FlightDate")}
    for c in ["DOT_ID_Reporting_Airline", "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID"]:
        typed[c] = as_int(c)
    for c in [*MINUTE_COLUMNS, "DivAirportLandings"]:
        typed[c] = as_minutes(c)
    for c in ["Cancelled", "Diverted"]:
        typed[c] = as_flag(c)
    for raw in CLOCK_COLUMNS.values():
        typed[raw] = clock_minutes(raw)
    typed["Tail_Number"] = F.when(F.length("Tail_Number") <= 10, F.col("Tail_Number"))
    return typed


def strict_cast_failures(rows: DataFrame) -> DataFrame:
    """Every non-NULL raw value a strict typed projection would reject, with its row count.

    All columns are checked in one scan: failing values are unpivoted to
    (column, text) pairs and counted; an empty result means the strict load passes.
    """
    fails = F.array(*[
        F.when(F.col(c).isNotNull() & typed.isNull(), F.struct(F.lit(c).alias("ColumnName"), F.col(c).alias("RawText")))
        for c, typed in strict_conversions().items()
    ])
    exploded = rows.select(F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("_f")).select("_f.*")
    return exploded.groupBy("ColumnName", "RawText").agg(F.count(F.lit(1)).alias("Rows"))


def wheel_time_quarantine(fact_with_raw: DataFrame, at, start_id: int = 1) -> DataFrame:
    """Fact rows whose wheels-off or wheels-on text does not parse, as quarantine rows.

    ``QuarantineID`` numbers rows consecutively from ``start_id`` with
    :func:`sequence_ids`, which needs no global window.
    """
    off_bad = F.col("WheelsOff").isNotNull() & F.col("WheelsOffTime").isNull()
    on_bad = F.col("WheelsOn").isNotNull() & F.col("WheelsOnTime").isNull()
    rule = (
        F.when(off_bad & on_bad, F.lit("unparseable WheelsOff and WheelsOn"))
        .when(off_bad, F.lit("unparseable WheelsOff"))
        .when(on_bad, F.lit("unparseable WheelsOn"))
    )
    rows = fact_with_raw.where(off_bad | on_bad)
    payload = F.to_json(F.struct(*[F.col(c) for c in FACT_COLUMNS], "WheelsOff", "WheelsOn"),
                        {"ignoreNullFields": "true"})
    q = rows.select(
        "FlightKey",
        F.lit("warehouse.fact_flight").alias("SourceTable"),
        rule.alias("FailedRule"),
        payload.alias("RowData"),
        F.lit(at).cast("timestamp").alias("QuarantinedAt"),
    )
    q = sequence_ids(q, "QuarantineID", ["FlightKey", "RowData"], start_id)
    return q.select("QuarantineID", "FlightKey", "SourceTable", "FailedRule", "RowData", "QuarantinedAt")


def sequence_ids(df: DataFrame, name: str, order: list[str], start: int = 1) -> DataFrame:
    """Consecutive ids from ``start`` without a global window.

    Rows are range-partitioned on ``order`` and stored with the number of their
    partition, since a second evaluation could cut the ranges elsewhere.  Each
    partition numbers its own rows, and per-partition counts give the offsets.
    """
    parts = materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()), "numbered")
    from pyspark.sql import Window

    local = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    out = local.join(F.broadcast(counts.select("_pid", "_off")), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("long")).drop("_pid", "_rn", "_off")


def check_file_shape(lines: DataFrame) -> DataFrame:
    """Per file, line shapes: field count outside quotes, carriage return, header.

    Quoted text and escaped characters are removed with regular expressions
    before the delimiters are counted, so commas inside quotes do not count.
    """
    line = F.col("line")
    unescaped = F.regexp_replace(line, r"\\.", "")
    unquoted = F.regexp_replace(unescaped, r'"[^"]*"', "")
    fields = (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")
    first = F.regexp_replace(F.regexp_extract(line, r'^("(?:[^"\\]|\\.)*"|[^,]*)', 1), r'^"(.*)"$', "$1")
    shaped = lines.select(
        "file_name",
        "line_no",
        fields.alias("FieldCount"),
        line.endswith("\r").alias("EndsWithCR"),
        (first == "Year").alias("IsHeader"),
    )
    return shaped.groupBy("file_name", "FieldCount", "EndsWithCR", "IsHeader").agg(
        F.count(F.lit(1)).alias("Lines"), F.min("line_no").alias("FirstLineNo")
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once (``GROUP BY ... HAVING count(*) > 1``)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def check_batch(batch: DataFrame, year: int, month: int) -> DataFrame:
    """Refuse a batch with no real date (50002) or no row in the month (50001); else its summary."""
    from contrail.operators.dimensions import LoadError

    summary = batch_precheck(batch, year, month)
    row = summary.first()
    if row["ErrorCode"] is not None:
        raise LoadError(f"batch {year}-{month:02d} refused", row["ErrorCode"])
    return batch.sparkSession.createDataFrame([row], summary.schema)

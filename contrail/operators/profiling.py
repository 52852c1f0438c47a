"""Profiling: ranges, candidate keys, value frequencies, distinct counts, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import as_int, is_data_row, month_of_file, real_date, yyyymm


def column_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Least and greatest non-NULL value of each column, compared by type, and NULL count.

    One aggregation computes every column's statistics; the wide row is then
    unpivoted.  Values are rendered as text after the typed comparison.
    """
    aggs = []
    for c in columns:
        render = (lambda x: F.date_format(x, "yyyy-MM-dd")) if dict(df.dtypes)[c] == "date" else (lambda x: x.cast("string"))
        aggs += [render(F.min(c)).alias(f"{c}|min"), render(F.max(c)).alias(f"{c}|max"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}|nulls")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.col(f"`{c}|min`").alias("MinValue"), F.col(f"`{c}|max`").alias("MaxValue"),
                 F.col(f"`{c}|nulls`").alias("NullRows"))
        for c in columns
    ])))


def distinct_counts(df: DataFrame, candidates: dict[str, list[str]]) -> DataFrame:
    """Rows and exact distinct tuples per candidate key; NULL parts compare equal.

    All candidates are counted in one aggregation, each by the SHA-256 digest of its
    columns, so that 32 bytes a row and candidate are shuffled however wide it is.
    """

    def digest(cols: list[str]) -> F.Column:
        return F.unhex(F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256))

    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_distinct(digest(cols)).alias(f"{name}|d") for name, cols in candidates.items()]
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("Candidate"), F.col("_rows").alias("Rows"), F.col(f"`{n}|d`").alias("DistinctValues"))
        for n in candidates
    ])))
    return long.select("Candidate", "Rows", "DistinctValues", (F.col("Rows") - F.col("DistinctValues")).alias("Duplicated"),
                       (F.col("Rows") == F.col("DistinctValues")).alias("IsUnique"))


def value_counts(df: DataFrame, exprs: dict[str, F.Column]) -> DataFrame:
    """Frequency of each value of each expression, NULL being a value, in one scan.

    Every row is unpivoted into one (expression, value) pair per expression and
    the pairs are counted; partial aggregation keeps the shuffle to distinct pairs.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(n).alias("Expression"), e.cast("string").alias("Value")) for n, e in exprs.items()]))
    return df.select(pairs).groupBy("Expression", "Value").agg(F.count(F.lit(1)).alias("Rows"))


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL values and exact NULL count of every column, in one pass.

    Rows are unpivoted to (column, value) pairs and one theta sketch is kept per
    column: exact for small sets, within about one percent for large ones.  Sketches leave
    out empty text, which is a value here, so that each value goes in behind a fixed character.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.concat(F.lit("="), F.col(c).cast("string")).alias("_v")) for c in df.columns
    ])))
    return pairs.groupBy("ColumnName").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("_v", 14)).cast("double").alias("ApproxDistinct"),
        F.count_if(F.col("_v").isNull()).alias("NullRows"),
    )


def preview(df: DataFrame, n: int = 5, columns: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """Up to ``n`` unordered rows, optionally distinct: a quick look after a load."""
    out = df.select(*columns) if columns else df
    if distinct:
        out = out.distinct()
    return out.limit(n)


def late_rows_by_file(staged: DataFrame) -> DataFrame:
    """Per source file, rows dated outside the file's month: a month load drops them."""
    d = real_date("FlightDate")
    rows = staged.select("SourceFile", d.alias("_d"), month_of_file("SourceFile").alias("FileMonth")).where(F.col("_d").isNotNull())
    late = yyyymm("_d") != F.col("FileMonth")
    agg = rows.groupBy("SourceFile", "FileMonth").agg(
        F.count(F.lit(1)).alias("FileRows"),
        F.count_if(late).alias("LateRows"),
        F.min(F.when(late, F.col("_d"))).alias("EarliestDate"),
        F.max(F.when(late, F.col("_d"))).alias("LatestDate"),
    )
    return agg.where(F.col("LateRows") > 0).select("SourceFile", F.col("FileMonth").cast("int"), "FileRows", "LateRows",
                                                   "EarliestDate", "LatestDate")


def carrier_code_reuse(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Two-letter codes used by more than one carrier id, with each id's dates."""
    rows = staged.select(
        F.col("Reporting_Airline").alias("Code"),
        as_int("DOT_ID_Reporting_Airline").alias("CarrierID"),
        real_date("FlightDate").alias("_d"),
    ).where(F.col("_d").isNotNull() & F.col("Code").isNotNull() & F.col("CarrierID").isNotNull())
    pairs = rows.groupBy("Code", "CarrierID").agg(
        F.min("_d").alias("FirstDate"), F.max("_d").alias("LastDate"), F.count(F.lit(1)).alias("Rows")
    )
    from pyspark.sql import Window

    pairs = pairs.withColumn("_ids", F.count(F.lit(1)).over(Window.partitionBy("Code"))).where(F.col("_ids") >= 2)
    reg = F.broadcast(registry.select(F.col("CarrierID").cast("int").alias("CarrierID")).distinct().withColumn("_reg", F.lit(True)))
    out = pairs.join(reg, "CarrierID", "left")
    return out.select("Code", "CarrierID", "FirstDate", "LastDate", "Rows", F.coalesce("_reg", F.lit(False)).alias("Registered"))


def data_only(staged: DataFrame) -> DataFrame:
    return staged.where(is_data_row())


def sort_rows(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows ordered on one or more keys (a global range-partitioned sort)."""
    return df.orderBy(*by)


def top_k(df: DataFrame, k: int, by: list, tie_breakers: list[str]) -> DataFrame:
    """``TOP k ... ORDER BY``: Spark keeps ``k`` rows per task, never sorting everything."""
    return df.orderBy(*by, *tie_breakers).limit(k)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """``SELECT DISTINCT`` over the columns."""
    return df.select(*cols).distinct()


def find_rows(df: DataFrame, predicate, cols: list[str] | None = None) -> DataFrame:
    """Analyst lookup: rows matching a predicate (``LIKE``, equality, ``OR``, ``IS NOT NULL``)."""
    out = df.where(predicate)
    return out.select(*cols) if cols else out

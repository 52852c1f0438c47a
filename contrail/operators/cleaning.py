"""Column-wise cleaning operators over staged text: each applies one rule to many columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import as_flag, as_int, as_minutes, clock_minutes, real_date


def cast_lenient(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text to ``date`` (real ``yyyy-MM-dd`` only) or integer types; a failure gives NULL."""
    cols = {}
    for c, t in types.items():
        cols[c] = real_date(c) if t == "date" else (as_int(c) if t == "int" else F.col(c).try_cast(t))
    return df.withColumns(cols)


def cast_measures(df: DataFrame, measures: list[str], flags: list[str] | None = None) -> DataFrame:
    """Decimal text (``-5.00``) to smallint minutes and flag text (``1.00``) to booleans."""
    cols = {c: as_minutes(c) for c in measures}
    cols.update({c: as_flag(c) for c in (flags or [])})
    return df.withColumns(cols)


def parse_hhmm(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``hhmm`` text columns to minutes after midnight (new column -> raw column); ``2400`` is NULL."""
    return df.withColumns({new: clock_minutes(raw) for new, raw in cols.items()})


def null_sentinels(df: DataFrame, cols: list[str], sentinels: list[str], trim: bool = False) -> DataFrame:
    """Marker values become NULL, matched ignoring case and trailing blanks; blanks too.

    With ``trim``, surviving values lose their surrounding blanks.
    """
    upper = [s.upper() for s in sentinels]
    out = {}
    for c in cols:
        key = F.upper(F.rtrim(c))
        kept = F.when(~key.isin(upper) & (F.rtrim(c) != ""), F.col(c))
        out[c] = F.trim(kept) if trim else kept
    return df.withColumns(out)


def strip_suffix(df: DataFrame, col: str, n: int = 4) -> DataFrame:
    """Drop the last ``n`` characters (``New York, NY`` -> ``New York``); shorter values are NULL."""
    c = F.col(col)
    return df.withColumn(col, F.when(F.length(c) >= n, F.expr(f"left(`{col}`, length(`{col}`) - {n})")))


def key_fanout(df: DataFrame, key: str, dependents: list[str]) -> DataFrame:
    """Distinct values of each dependent column per key, and the rows per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("Rows"), *[F.count_distinct(d).alias(f"Distinct{d}") for d in dependents]
    )

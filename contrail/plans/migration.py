"""Migrating a stored fact from raw ``hhmm`` text times to minute columns.

Add the minute columns (backfilled from the text), audit the conversion,
copy failing wheel-time rows to the quarantine, and only then rewrite the
table without the text columns.  The rewritten table is checkpointed first,
so the write does not read the folder it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import clock_minutes
from contrail.operators.quality import conversion_audit, wheel_time_quarantine
from contrail.schemas import CLOCK_COLUMNS, FACT_COLUMNS
from contrail.sources.tables import append_rows, materialize, read_or_empty, replace_table
from contrail.schemas import BAD_ROWS_SCHEMA


def append_quarantine(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append quarantine rows, numbering them after the stored ids; returns what was appended."""
    stored = read_or_empty(spark, path, BAD_ROWS_SCHEMA)
    top = stored.agg(F.max("QuarantineID").alias("m")).first()["m"] or 0
    shifted = materialize(rows.withColumn("QuarantineID", (F.col("QuarantineID") + F.lit(top)).cast("long")))
    append_rows(shifted, path)
    return shifted


def migrate_time_columns(spark: SparkSession, table: str, quarantine: str, at) -> DataFrame:
    """Run the migration on the fact stored at ``table``; returns the audit, one row per column."""
    stored = spark.read.parquet(table)
    migrated = stored.withColumns({minute: clock_minutes(text) for minute, text in CLOCK_COLUMNS.items()})
    pairs = {text: (text, F.col(minute)) for minute, text in CLOCK_COLUMNS.items()}
    audit = materialize(conversion_audit(migrated, pairs)).select(
        F.col("FactColumn").alias("TextColumn"),
        F.create_map(*[x for m, t in CLOCK_COLUMNS.items() for x in (F.lit(t), F.lit(m))])[F.col("FactColumn")].alias("MinuteColumn"),
        "RawPresent",
        "Failed",
    )
    append_quarantine(spark, wheel_time_quarantine(migrated, at), quarantine)
    final = materialize(migrated.select(*FACT_COLUMNS))
    replace_table(final, table, ["FlightMonth"])
    return audit

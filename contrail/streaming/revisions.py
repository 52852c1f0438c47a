"""The latest restatement of each flight, from a stream of late, out-of-order records.

Exact repeated records are removed first with a streaming ``dropDuplicates``
on (flight key, record digest); its state is spread over tasks by that pair.
The remaining records are folded per flight key with
``applyInPandasWithState`` into a state of constant size: the greatest
(ReleasedAt, SourceFile), the winning values, whether a different record
ties with it, and how many distinct records were seen.  No watermark is used,
so no revision is ever dropped however late it arrives; the result does not
depend on arrival order or batch boundaries.  Each micro-batch's updated keys
are written to their own batch folder (rewritten if the batch is replayed),
and the current table takes each key's row from its latest batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contrail.functions import flight_key, real_date

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUE_COLUMNS = ["ArrDelay", "Cancelled", "Tail_Number"]
OUTPUT_SCHEMA = (
    "FlightKey bigint, State string, ReleasedAt timestamp, SourceFile string, "
    "ArrDelay string, Cancelled string, Tail_Number string, Revisions bigint"
)
STATE_SCHEMA = (
    "released timestamp, source string, digest string, ArrDelay string, Cancelled string, "
    "Tail_Number string, conflict boolean, seen bigint"
)


def revision_records(revisions: DataFrame) -> DataFrame:
    """Dated restatements with their flight key and a digest of the whole record."""
    cols = revisions.columns
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    dated = revisions.withColumn("_date", real_date("FlightDate")).where(F.col("_date").isNotNull())
    return dated.select(
        flight_key("_date").alias("FlightKey"),
        "ReleasedAt",
        "SourceFile",
        *VALUE_COLUMNS,
        digest.alias("RecordDigest"),
    )


def _fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        released, source, digest, arr, canc, tail, conflict, seen = state.get
    else:
        released = source = digest = arr = canc = tail = None
        conflict, seen = False, 0
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            seen += 1
            rank = (row.ReleasedAt, row.SourceFile)
            if released is None or rank > (released, source):
                released, source, digest = row.ReleasedAt, row.SourceFile, row.RecordDigest
                arr, canc, tail = row.ArrDelay, row.Cancelled, row.Tail_Number
                conflict = False
            elif rank == (released, source) and row.RecordDigest != digest:
                conflict = True
    state.update((released, source, digest, arr, canc, tail, conflict, seen))
    values = (None, None, None) if conflict else (arr, canc, tail)
    yield pd.DataFrame(
        {
            "FlightKey": [key[0]],
            "State": ["conflict" if conflict else "latest"],
            "ReleasedAt": [released],
            "SourceFile": [source],
            "ArrDelay": [values[0]],
            "Cancelled": [values[1]],
            "Tail_Number": [values[2]],
            "Revisions": [seen],
        }
    )


def latest_revisions(records: DataFrame) -> DataFrame:
    """Stateful fold of a stream of revision records into one current row per flight.

    Each distinct record reaches the fold once: repeats are dropped on
    (flight key, digest) before it.
    """
    distinct = records.dropDuplicates(["FlightKey", "RecordDigest"])
    return distinct.groupBy("FlightKey").applyInPandasWithState(
        _fold, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def run_latest_revisions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema=None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Run the stream over the Parquet files in folder ``source`` until caught up.

    ``file_glob`` limits the files read (for example one table's file in a
    shared folder).  Restarting with the same ``checkpoint`` resumes: processed
    files are not read again and the per-key state is restored.  Returns the
    current table.
    """
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if schema is None:
        schema = (spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read).parquet(source).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = latest_revisions(revision_records(reader.parquet(source)))
    updates = f"{output.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(updates)
        )

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_revisions(spark, updates)


def current_revisions(spark: SparkSession, updates: str) -> DataFrame:
    """Each key's row from the latest batch that touched it."""
    rows = spark.read.parquet(updates)
    cols = [c for c in rows.columns if c not in ("FlightKey", "batch_id")]
    latest = rows.groupBy("FlightKey").agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select("FlightKey", "_r.*")

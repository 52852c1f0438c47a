"""Parquet tables of a data folder and of the warehouse."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_state(spark: SparkSession, root: str, name: str) -> tuple[int, int, int]:
    """Files, bytes and time of change of a stored table: equal as long as nobody has rewritten it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{name}.parquet"))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(p)
    return held.getFileCount(), held.getLength(), fs.getFileStatus(p).getModificationTime()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one of ``schema`` if nothing is stored yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def shared_scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is read from the session;
    only when the session has none is a local one chosen, as happens in tests.
    """
    base = checkpoint_root(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When none is set, a local folder is made only for a local master (tests,
    one machine); on a cluster a machine-local folder would not be seen by the
    other executors, so the job stops and asks for the setting.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        configured = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """While the block runs, Spark generates no method that the JVM leaves uncompiled, which it does beyond 8,000 bytes.

    Typing a staged row takes dozens of expressions; in one method they are interpreted and take twice as long.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut lineage: write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Used before a table is rewritten from data that was read from it, where a
    result feeds several later steps, and where a later step must not recompute
    an earlier one after an executor is lost.  Unlike ``DataFrame.checkpoint``
    the plan runs once, and later reads are columnar and pruned.
    """
    spark = df.sparkSession
    path = shared_scratch(spark, name)
    with compiled_in_parts(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one job writes for its own use, deleted when the job's block ends.

    ``with Scratch(spark) as scratch: t = scratch.keep(df, "name")`` cuts lineage as
    ``materialize`` does.  What the job returns must not read a table kept here.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        for path in self.paths:
            self._delete(path)
        self.paths = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back."""
        path = shared_scratch(self.spark, name)
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, path: str) -> None:
        """Remove a folder that this scope wrote."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows dealt out by the partitions they will be written to, in tasks of about equal size.

    A task sorts what it writes by partition.  Without this it would hold its whole share of the input, and
    leave a small file in every partition.
    """
    return df.hint("rebalance", *columns)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Truncate and load: the table holds exactly ``df`` afterwards."""
    w = (by_partition(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table; existing files are never touched."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_missing(spark: SparkSession, df: DataFrame, path: str, keys: list[str], schema) -> DataFrame:
    """Insert only rows whose key is absent from the stored table; stored rows never change.

    The stored files are listed when the job is planned, and appended files
    appear only when the job commits, so the anti join never sees its own
    output; a retried task reads the same listing.
    """
    existing = read_or_empty(spark, path, schema)
    new_rows = df.join(existing.select(*keys), keys, "left_anti")
    append_rows(new_rows, path)
    return new_rows


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions of ``column`` present in ``df``; others stay."""
    (
        by_partition(df, [column]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """Rows as JSON objects, one per line; NULL fields are left out."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def migrate_columns(df: DataFrame, add: dict[str, F.Column], drop: list[str]) -> DataFrame:
    """Add (backfill) columns from expressions, then drop the old ones."""
    return df.withColumns(add).drop(*drop)

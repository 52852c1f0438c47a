"""Zipped monthly files, expanded into lines by many tasks at once.

Spark has no zip codec, so archives are read as binary files; each archive
is expanded by one Python task (``mapInPandas``) that streams its entries
line by line and yields them in Arrow batches.  Archives are independent, so
thousands expand in parallel; an archive must stay below Spark's 2 GB
binary-file limit.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _expand(batches: Iterator[pd.DataFrame], batch_lines: int = 20000) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for content in pdf["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    names, numbers, lines = [], [], []
                    with zf.open(info) as fh:
                        for n, raw in enumerate(fh, start=1):
                            if raw.endswith(b"\n"):
                                raw = raw[:-1]
                            names.append(info.filename)
                            numbers.append(n)
                            lines.append(raw.decode("utf-8"))
                            if len(lines) >= batch_lines:
                                yield pd.DataFrame({"file_name": names, "line_no": numbers, "line": lines})
                                names, numbers, lines = [], [], []
                    if lines:
                        yield pd.DataFrame({"file_name": names, "line_no": numbers, "line": lines})


def read_zipped_lines(spark: SparkSession, paths: str | list[str], partitions: int | None = None) -> DataFrame:
    """Lines of every entry of every zip archive under ``paths``.

    One archive per task: the binary rows are spread over ``partitions`` tasks
    (default: one per archive) before expansion.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths).select("path", "content")
    n = partitions or max(1, archives.select("path").count())
    spread = archives.repartition(n, "path")
    return spread.mapInPandas(_expand, LINE_SCHEMA)


def read_zipped_csv(spark: SparkSession, paths: str | list[str], partitions: int | None = None) -> DataFrame:
    """Staged rows from zipped monthly CSV files: expanded, parsed by position, headers dropped.

    Expanding an archive is one task (a deflate stream cannot be split), so the
    expanded lines are hash-partitioned on (file, line) before parsing: one very
    large archive then spreads its parsing and everything after it over all tasks.
    """
    from contrail.sources.landing import stage_lines

    lines = read_zipped_lines(spark, paths)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = lines.repartition(n, "file_name", "line_no")
    return stage_lines(spread).withColumn("SourceFile", F.col("file_name"))

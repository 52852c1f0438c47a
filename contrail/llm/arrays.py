"""Fixed-size arrays summed over all tasks, and Arrow batches: their size, and groups read from sorted ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values in one row of a distributed array.
SLOT = 4096

#: Bytes of rows that a Python task is handed at once.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """While the block runs, jobs hand texts to Python by bytes, not by thousands of rows of any length.

    Tasks then need the same memory for short and long texts.  The session's own limit is put back afterwards.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, f"{BATCH_BYTES}b")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def slots(values: np.ndarray) -> tuple[list[int], list[bytes]]:
    """An array cut into numbered rows, all-zero rows left out."""
    flat = np.ascontiguousarray(values).reshape(-1)
    cut = [(k, flat[k * SLOT : (k + 1) * SLOT]) for k in range(-(-len(flat) // SLOT))]
    cut = [(k, part) for k, part in cut if part.any()]
    return [k for k, _ in cut], [part.tobytes() for _, part in cut]


def summed(rows: DataFrame, size: int, dtype: str) -> np.ndarray:
    """The sum of the arrays that tasks gave as rows (slot int, part binary).

    Its size is a parameter of the caller, never the amount of data.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["slot"].to_pylist(), batch["part"]):
                values = np.frombuffer(part.as_buffer(), dtype=dtype)
                total[k] = total[k] + values if k in total else values.copy()
        yield pa.RecordBatch.from_pydict(
            {"slot": pa.array(total.keys(), pa.int32()), "part": pa.array((v.tobytes() for v in total.values()), pa.binary())}
        )

    out = np.zeros(size, dtype=dtype)
    spread = rows.repartition("slot").mapInArrow(add, "slot int, part binary")
    for row in spread.collect():
        values = np.frombuffer(row.part, dtype=dtype)
        out[row.slot * SLOT : row.slot * SLOT + len(values)] = values
    return out


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches sorted by ``key`` (an integer without nulls), recut so that no group is split.

    With each batch come the places where its groups begin, and its length at the end.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1][key][0].as_py() != keys[0]):
            yield _cut([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _cut(held, key)


def _cut(parts: list[pa.RecordBatch], key: str) -> tuple[pa.RecordBatch, list[int]]:
    batch = pa.concat_batches([p for p in parts if p.num_rows])
    keys = batch[key].to_numpy()
    return batch, [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]


def dealt(rows: DataFrame, totals: DataFrame, group: str, most: int) -> DataFrame:
    """Deal the rows of each group out in pairs of blocks, so that every two rows meet in one block.

    ``totals`` (group, total) gives the weight of each group; a block pair holds about
    ``2 * most`` of it, however large the group is.  Adds ``block``, and ``side``: 1 or 2 in a pair
    of two blocks, where only rows of different sides are to be compared (one side may be empty), and
    0 for all rows where they are one block.
    A row needs an ``id``.
    """
    n = F.greatest(F.lit(1), F.ceil(F.col("total") / most)).cast("int")
    return (
        rows.join(totals.select(group, n.alias("n")), group)
        .withColumn("own", F.expr("cast(pmod(xxhash64(id), n) as int)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumn("block", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", F.expr("int(own <> other) + int(own > other)"))
        .drop("n", "own", "other")
    )

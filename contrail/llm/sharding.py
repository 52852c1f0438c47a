"""Deal documents out to shards of equal bytes by histogram sort, with DataFrame functions only.

Every row gets one 62-bit sort key: the hash of its text, and in the last bits the hash of its
id.  Equal texts are neighbours in this order, yet a text that holds a third of all rows can
still be cut anywhere.  The splitters between shards are found by counting exact bytes below
candidate keys: first for 4096 ranges of all keys, then again inside the few ranges that hold a
splitter, until a range is within the tolerance.  Then the rows move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.tables import Scratch, materialize

KEY_BITS = 62

#: Bits that each round of counting adds to the known part of a splitter.
ROUND_BITS = 12

#: Rows are numbered in cells: by the first bits of the key and the last ones, which spread equal texts.
CELL_BITS, LANE_BITS = 10, 8


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that cut the rows of ``keys`` (key, size) into runs of equal summed size.

    The size below a splitter misses its target by at most ``tolerance`` of a shard, or by the
    rows of one single key.  The driver receives at most 4096 counts per splitter and round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = {k: total * k / shards for k in range(1, shards)}
    splitters, inside, shift = {}, {0: (0, list(wanted))}, KEY_BITS
    while inside and total:
        step = min(ROUND_BITS, shift)
        shift -= step
        above = F.shiftright("key", shift + step)
        counted = keys.where(above.isin(list(inside))).groupBy(F.shiftright("key", shift).alias("range")).agg(F.sum("size").alias("size"))
        ranges: dict[int, list[tuple[int, int]]] = {}
        for row in counted.collect():
            ranges.setdefault(row["range"] >> step, []).append((row["range"], row["size"]))
        found: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, targets) in inside.items():
            for at, size in sorted(ranges[parent]):
                for k in [k for k in targets if below <= wanted[k] < below + size]:
                    if size <= tolerance * total / shards or shift == 0:
                        nearer = at + (wanted[k] - below > size / 2)
                        splitters[k] = nearer << shift
                    else:
                        found.setdefault(at, (below, []))[1].append(k)
                below += size
        inside = found
    return [splitters.get(k, 0) for k in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text", tolerance: float = 0.001) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``shard`` (0 to shards - 1) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none), the sum of which is near
    equal in all shards.  ``slot`` numbers the rows of a shard from 0 without gaps.  Columns of
    ``docs`` with these names are replaced.  Rows equal in id and text share a key, so that they
    stay in one shard.  Reruns give the same shards; rows equal in id and text may swap slots.
    An empty table gives an empty result.
    """
    hashed = F.xxhash64(text_column).bitwiseAND(F.lit((1 << KEY_BITS) - (1 << 24)))
    rows = docs.withColumn("size", (F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("long")).withColumn(
        "_key", hashed.bitwiseOR(F.xxhash64(id_column).bitwiseAND(F.lit((1 << 24) - 1)))
    )
    cell, lane = F.shiftright("_key", KEY_BITS - CELL_BITS).cast("int"), F.col("_key").bitwiseAND((1 << LANE_BITS) - 1).cast("int")
    with Scratch(docs.sparkSession) as scratch:
        keys = scratch.keep(rows.select(F.col("_key").alias("key"), "size"), "shard-keys")
        shard = sum((F.when(F.col("_key") >= s, 1).otherwise(0) for s in find_splitters(keys, shards, tolerance)), F.lit(0)).cast("int")
        placed = keys.withColumnRenamed("key", "_key").withColumn("shard", shard).withColumn("_cell", cell).withColumn("_lane", lane)
        before = Window.partitionBy("shard").orderBy("_cell", "_lane").rowsBetween(Window.unboundedPreceding, -1)
        counts = placed.groupBy("shard", "_cell", "_lane").agg(F.count("*").alias("rows"))
        starts = counts.select("shard", "_cell", "_lane", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
        # at most 2**18 rows and the shards' edges, whatever the input
        starts = materialize(starts, "shard-starts")
    within = Window.partitionBy("shard", "_cell", "_lane").orderBy("_key", id_column)
    return (
        rows.withColumn("shard", shard)
        .withColumn("_cell", cell)
        .withColumn("_lane", lane)
        .withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "_cell", "_lane"])
        .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long"))
        .drop("_key", "_cell", "_lane", "_place", "_start")
    )

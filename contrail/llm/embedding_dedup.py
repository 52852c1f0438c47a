"""Near copies among embeddings: learned binary codes, Hamming tables, exact cosines.

Iterative quantisation learns a rotation after which the signs of the coordinates are balanced
bits that keep angles well.  Vectors whose codes share one of several 16-bit pieces meet in a
table and are compared by their original values.  A pair that meets in several tables counts
in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import dealt, whole_groups
from contrail.llm.components import connected_components
from contrail.sources.tables import Scratch, materialize

#: Vectors that the rotations are fitted on at most, chosen by the hash of their id.
FIT_ROWS = 10_000

#: Tables that codes are looked up in at least.  Short vectors have few pieces a code, and so get more rotations.
TABLES = 16

#: Vectors in one block of a table's bucket.
BLOCK_ROWS = 1_000

PIECE_BITS = 16


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection (dimension x bits) whose signs are codes; bits are a multiple of 16."""
    dimension = sample.shape[1]
    bits = max(PIECE_BITS, dimension // PIECE_BITS * PIECE_BITS)
    random = np.random.default_rng(seed)
    if len(sample) < 2 or bits > dimension:
        return random.standard_normal((dimension, bits))
    axes = np.linalg.eigh(np.cov(sample, rowvar=False))[1][:, ::-1][:, :bits]
    reduced = (sample - sample.mean(axis=0)) @ axes
    rotation = np.linalg.qr(random.standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ reduced)
        rotation = (left @ right).T
    return axes @ rotation


def rotations_for(dimension: int) -> int:
    """How many rotations fill the tables: four for 64 dimensions, more for fewer.

    Codes of fewer than 32 dimensions hold more chance, which twice the tables make up for.
    """
    pieces = max(1, dimension // PIECE_BITS)
    return max(4, -(-TABLES // pieces) * (2 if dimension < 2 * PIECE_BITS else 1))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimension))
    out[np.arange(dimension) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _encode(rotations: list[np.ndarray], mean: np.ndarray):
    """The 16-bit pieces of every vector's codes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(PIECE_BITS)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"], len(mean)) - mean
                pieces = [((vectors @ r).reshape(len(vectors), -1, PIECE_BITS) >= 0) @ weights for r in rotations]
                pieces = np.concatenate(pieces, axis=1).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(pieces.reshape(-1)), pieces.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "label", "copies", "vector")), lists], ["id", "label", "copies", "vector", "codes"])

    return run


def _compare(dimension: int, cosine: float):
    """Per block of one bucket: how many vectors each is linked with, and its local component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "block"):
            vectors = _matrix(batch["vector"], dimension)
            codes = batch["codes"].flatten().to_numpy().reshape(batch.num_rows, -1)
            ids, copies, sides, table = (batch[c].to_numpy() for c in ("id", "copies", "side", "table"))
            links, roots = np.zeros(len(ids), dtype=np.int64), ids.copy()
            for a, b in zip(cuts[:-1], cuts[1:]):
                near = vectors[a:b] @ vectors[a:b].T >= cosine
                np.fill_diagonal(near, False)
                if sides[a:b].any():
                    near &= sides[a:b, None] != sides[a:b]
                x, y = np.nonzero(near)
                if not len(x):
                    continue
                earlier = codes[a:b, : table[a]]
                first = ~(earlier[x] == earlier[y]).any(axis=1)
                np.add.at(links, a + x[first], copies[a + y[first]])
                root = roots[a:b]  # a view: smallest id within reach, spread until nothing changes
                while True:
                    before = root.copy()
                    np.minimum.at(root, x, root[y])
                    if (root == before).all():
                        break
            some = np.flatnonzero((links > 0) | (roots != ids))
            yield pa.RecordBatch.from_pydict({"id": ids[some], "root": roots[some], "links": links[some]})

    return run


def embedding_links(vectors: DataFrame, cosine: float = 0.98, rotations: int | None = None) -> DataFrame:
    """Link vectors of one label whose cosine reaches the threshold.

    ``vectors`` has vec_id, embedding (array of numbers) and label.  Returns one row per vector:
    vec_id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable by links, itself included) and ``kept`` (the vector has that id).  Every pair is decided by its
    exact cosine in double precision; a pair right at 0.98 is found with a chance above 0.99.
    Vectors without a label, and those that are null, empty, all zero or hold a null or
    non-finite number, link with nothing.  Vectors of unequal length compare as padded with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    sound = F.expr(
        "id is not null and label is not null and size(vector) > 0 and exists(vector, x -> x <> 0) "
        "and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    )
    with Scratch(spark) as scratch:
        # equal vectors are one class; the hash only gathers them, the vector itself decides
        classes = scratch.keep(
            rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes"
        )
        dimension = classes.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = classes.select("vector").orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toArrow()["vector"].combine_chunks()
        fitted = _matrix(sample, dimension) if len(sample) else np.zeros((0, dimension))
        mean = fitted.mean(axis=0) if len(fitted) else np.zeros(dimension)
        learned = [learn_rotation(fitted, seed) for seed in range(rotations or rotations_for(dimension))]
        coded = scratch.keep(
            classes.select("id", "label", "copies", "vector").mapInArrow(
                _encode(learned, mean), f"id long, label {dict(classes.dtypes)['label']}, copies long, vector array<double>, codes array<int>"
            ),
            "vector-codes",
        )
        places = coded.select("id", "label", F.posexplode("codes").alias("table", "piece")).select(
            "id", "table", F.xxhash64("label", "table", "piece").alias("bucket")
        )
        totals = places.groupBy("bucket").agg(F.count("*").alias("total")).where("total > 1")
        linked = scratch.keep(
            dealt(places, totals, "bucket", BLOCK_ROWS)
            .select("id", "table", "block", "side")
            .join(coded.select("id", "copies", "vector", "codes"), "id")
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(_compare(dimension, cosine), "id long, root long, links long"),
            "vector-links",
        )
        components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
        found = classes.join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
        found = found.select(
            "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        )
        out = rows.join(found, ["label", "vector"], "left").select(
            F.col("id").alias("vec_id"),
            F.when(sound, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
            F.when(sound, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        )
        return materialize(out.withColumn("kept", F.col("vec_id") == F.col("component_id")), "vector-dedup")

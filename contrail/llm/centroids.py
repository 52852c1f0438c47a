"""Cluster vectors around moving centroids, rescanning only those whose nearest centroid may have changed.

A vector stays with its centroid as long as that is nearer than every other one.  The gap between
the second nearest and the nearest distance says how far centroids may move before this can end.
Each cluster keeps its vectors in a heap by gap, with the smallest on top.  When centroids move, an
offset for the whole cluster grows by what its gaps lose at most.  Only vectors whose gap the offset
has used up are popped, compared with all centroids exactly and put into the heap of the nearest.

Vectors stay in blocks, one row of a stored table each, with their heaps; nothing is shuffled.  A
round writes the next table, so that a lost executor repeats its own blocks of one round.  Between
rounds the driver holds centroids and sums only: clusters times components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import slots, small_batches, summed
from contrail.sources.tables import Scratch, materialize

#: Scaled components lie between minus and plus this, so that squared distances fit in 64 bits.
LARGEST = 1 << 24

#: What rounding may add to a distance of 64-bit floats; gaps are narrowed by it.
SLACK = 1e-5

STATE = "ids binary, vectors binary, heap_sizes binary, gaps binary, places binary, slot int, part binary"


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector its nearest centroid (the smaller number of equals), the squared distance and the gap to the next."""
    distances = np.stack([squared(vectors, c) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    rows = np.arange(len(vectors))
    first = distances[rows, best]
    distances[rows, best] = np.iinfo(np.int64).max
    gap = np.sqrt(distances.min(axis=1).astype(np.float64)) - np.sqrt(first.astype(np.float64))
    return best, first, gap - SLACK


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Block:
    """The vectors of one stored row and, per cluster, a heap of (gap and the offset at its entry, place)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.ids, self.vectors, self.heaps = ids, vectors, heaps

    @classmethod
    def read(cls, row: dict, dimension: int) -> "Block":
        sizes, gaps, places = (np.frombuffer(row[c], dtype=t) for c, t in (("heap_sizes", "i8"), ("gaps", "f8"), ("places", "i4")))
        ends = np.cumsum([0, *sizes]).tolist()
        entries = list(zip(gaps.tolist(), places.tolist()))
        vectors = np.frombuffer(row["vectors"], dtype="i4").reshape(-1, dimension)
        return cls(np.frombuffer(row["ids"], dtype="i8"), vectors, [entries[a:b] for a, b in zip(ends[:-1], ends[1:])])

    def columns(self) -> list[bytes]:
        entries = [e for heap in self.heaps for e in heap]
        return [
            self.ids.tobytes(), self.vectors.astype("i4").tobytes(), np.array([len(h) for h in self.heaps], dtype="i8").tobytes(),
            np.array([e[0] for e in entries], dtype="f8").tobytes(), np.array([e[1] for e in entries], dtype="i4").tobytes(),
        ]

    def scan(self, places: np.ndarray, centroids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Put vectors into the heaps of their nearest centroids; returns these."""
        best, _, gap = nearest(self.vectors[places].astype(np.int64), centroids)
        for entry in zip(best.tolist(), (gap + offsets[best]).tolist(), places.tolist()):
            heappush(self.heaps[entry[0]], entry[1:])
        return best

    def expired(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the vectors whose gap is used up; their places and the clusters they leave."""
        places, left = [], []
        for k, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= offsets[k]:
                places.append(heappop(heap)[1])
                left.append(k)
        return np.array(places, dtype=np.int64), np.array(left, dtype=np.int64)


def _totals(sums: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """What a task adds to the clusters' sums and counts, as the last rows of its state."""
    keys, parts = slots(sums)
    empty = [pa.nulls(len(keys), pa.binary())] * (len(names) - 2)
    return pa.RecordBatch.from_arrays([*empty, pa.array(keys, pa.int32()), pa.array(parts, pa.binary())], names)


def _add(sums: np.ndarray, clusters: np.ndarray, vectors: np.ndarray, sign: int) -> None:
    np.add.at(sums, clusters, sign * np.column_stack([vectors.astype(np.int64), np.ones(len(vectors), dtype=np.int64)]))


def _names() -> list[str]:
    return [c.split()[0] for c in STATE.split(", ")]


def _first_round(centroids: np.ndarray):
    """Compare every vector with all centroids and build the heaps."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimension = centroids.shape
        sums = np.zeros((k, dimension + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimension).astype("i4")
            best, _, gap = nearest(vectors.astype(np.int64), centroids)
            heaps = []
            for j in range(k):
                places = np.flatnonzero(best == j)
                heaps.append(list(zip(gap[places].tolist(), places.tolist())))
                heapify(heaps[-1])
            _add(sums, best, vectors, 1)
            block = Block(batch["id"].to_numpy(), vectors, heaps)
            yield pa.RecordBatch.from_arrays([*(pa.array([c], pa.binary()) for c in block.columns()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary())], _names())
        yield _totals(sums, _names())

    return run


def _next_round(centroids: np.ndarray, offsets: np.ndarray):
    """Rescan the vectors whose gap the moves of the centroids have used up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimension = centroids.shape
        sums = np.zeros((k, dimension + 1), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row, dimension)
                places, left = block.expired(offsets)
                if len(places):
                    joined = block.scan(places, centroids, offsets)
                    moved = joined != left
                    _add(sums, left[moved], block.vectors[places[moved]], -1)
                    _add(sums, joined[moved], block.vectors[places[moved]], 1)
                yield pa.RecordBatch.from_arrays([*(pa.array([c], pa.binary()) for c in block.columns()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary())], _names())
        yield _totals(sums, _names())

    return run


def _members(centroids: np.ndarray):
    """Each vector's id, cluster and squared distance."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block.read(row, centroids.shape[1])
                for k, heap in enumerate(block.heaps):
                    places = np.array([place for _, place in heap], dtype=np.int64)
                    away = squared(block.vectors[places].astype(np.int64), centroids[k])
                    yield pa.RecordBatch.from_pydict(
                        {"id": block.ids[places], "cluster": np.full(len(places), k, dtype=np.int32), "distance": away}
                    )

    return run


def _moved(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Per cluster, what its gaps lose at most when the centroids move: its own move and the longest other one."""
    moves = np.sqrt(((after - before).astype(np.float64) ** 2).sum(axis=1)) + SLACK
    others = [np.delete(moves, k).max(initial=0.0) for k in range(len(moves))]
    return moves + np.array(others)


def cluster_vectors(
    rows: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dimension: int = 64,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Lloyd's clustering in whole numbers: the same result on every run and any partitioning.

    Takes vectors with exactly ``dimension`` components, none null or non-finite, and an id; a
    component x counts as ``floor(scale * x)``.  Others are left out, as are vectors with a scaled
    component beyond 2**24.  Centroids start as the vectors with the smallest SHA-256 of ``1:<id>``
    (rows that repeat an id: the smaller vector first), fewer if there are fewer vectors.  In each
    round every vector joins the nearest centroid (of equals, the smaller number), which then moves
    to the mean, rounded down; one without vectors stays.

    Returns per vector: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over its cluster and over all) and ``centroid_sha256`` (of the
    centroid's components, joined by commas).  No vectors give no rows.
    """
    scaled = F.transform(vector_column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    fits = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    whole = rows.where(F.col(id_column).isNotNull() & (F.size(vector_column) == dimension) & fits)
    vectors = whole.select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = [r.vector for r in vectors.orderBy(order, "vector").limit(clusters).collect()]
    columns = f"{id_column} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return rows.sparkSession.createDataFrame([], columns)
    centroids = np.array(first, dtype=np.int64)
    offsets = np.zeros(len(centroids))
    with Scratch(rows.sparkSession) as scratch, small_batches(rows.sparkSession):
        state = scratch.keep(vectors.mapInArrow(_first_round(centroids), STATE), "clusters")
        sums = np.zeros(centroids.shape + np.array([0, 1]), dtype=np.int64)
        for _ in range(rounds):
            sums += summed(state.where("slot is not null").select("slot", "part"), sums.size, "int64").reshape(sums.shape)
            counts = sums[:, -1:]
            after = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)
            offsets, centroids = offsets + _moved(centroids, after), after
            state = scratch.keep(state.where("slot is null").mapInArrow(_next_round(centroids, offsets), STATE), "clusters")
        members = scratch.keep(state.where("slot is null").mapInArrow(_members(centroids), "id long, cluster int, distance long"), "members")
        inertia = {r.cluster: r.inertia for r in members.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
        known = None not in inertia.values() and sum(inertia.values()) < 1 << 63
        total = sum(inertia.values()) if known else None
        digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
        facts = [(k, inertia.get(k), total, digests[k]) for k in range(len(centroids))]
        about = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
        out = members.withColumnRenamed("id", id_column).join(F.broadcast(about), "cluster")
        return materialize(out.select(*(c.split()[0] for c in columns.split(", "))), "clustered")

"""Similarity join of texts on their sets of word n-grams, by walking a prefix tree.

Two texts are linked when the Jaccard similarity of their sets reaches the threshold.  The
join finds every link and works in four steps:

1. Texts with equal sets become one class, known by its smallest id.  The same pass counts
   n-grams in a fixed-size sketch, which gives all tasks one global order, rare first.
2. Two sets can only reach the threshold if they share one of their rarest n-grams (a
   known fraction of each set).  Classes that share one and whose signatures aren't plainly
   different form a candidate group, also through others.  A signature counts the set's n-grams
   in equal ranges of hashes.  The counts of two sets can't differ by more than the n-grams that
   only one of them has, so that no similar pair is lost.  Many n-grams are shared by just the
   same classes, as those of a common passage; these classes meet once.
3. Each group is dealt out in pairs of blocks of bounded size.  A task stores the sets of
   its blocks in a prefix tree, common n-grams first, and walks it with each set: sets
   under one node share the overlap counted so far, and a subtree is left as soon as what
   remains of both sides can't reach the threshold.
4. Linked classes are joined into components by id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.arrays import dealt, slots, small_batches, summed, whole_groups
from contrail.llm.components import connected_components
from contrail.llm.marks import perhaps_listed, surely_unlisted
from contrail.sources.tables import Scratch, materialize

#: log2 of the number of counters that order n-grams by frequency.
SKETCH_BITS = 18

#: N-grams in one block of a candidate group, and rows in one block of a shared n-gram (long texts weigh more).
BLOCK_NGRAMS, BLOCK_ROWS = 1_000_000, 50_000

#: log2 of the ranges in a signature, at least and at most.  Sets of over 2**16 n-grams are told apart less well.
RANGE_BITS, MOST_RANGE_BITS = 5, 12


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def signature(grams: np.ndarray) -> bytes:
    """How many n-grams of a set have hashes in each of 2**k equal ranges, about 8 to 16 in one."""
    bits = min(max(RANGE_BITS, (len(grams) // 16).bit_length()), MOST_RANGE_BITS)
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def alike(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Which sets, given by signatures (rows) and sizes, may be similar: false only for those that can't be."""
    ranges = min(a.shape[-1], b.shape[-1])
    a, b = (x if x.shape[-1] == ranges else x.reshape(*x.shape[:-1], ranges, -1).sum(axis=-1, dtype=np.int32) for x in (a, b))
    # n-grams that only one of the sets has: at least so many, and in similar sets at most a share of both sizes
    apart = (np.maximum(a, b) - np.minimum(a, b)).sum(axis=-1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * (size_a + size_b)


def _describe(width: int):
    """Per text its id, set size, digest and signature; at a task's end, its counts for the sketch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "size", "digest", "signature", "slot", "part"]
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for a, b, data, offsets in words.pieces(batch["text"]):
                sets = list(words.shingles(*words.hashed(data, offsets), width))
                counts += np.bincount(_slot(np.concatenate(sets)), minlength=len(counts))
                digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                columns = [batch["id"].slice(a, b - a), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())]
                columns.append(pa.array(map(signature, sets), pa.binary()))
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(b - a, pa.int32()), pa.nulls(b - a, pa.binary())], names)
        keys, parts = slots(counts)
        n = len(keys)
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(n, kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary())), pa.array(keys, pa.int32()), pa.array(parts, pa.binary())],
            names,
        )

    return run


def _rarest(counts: np.ndarray, width: int, percent: int):
    """Per text, the n-grams of which a similar set must share one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in words.pieces(batch["text"]):
                first, sizes = [], []
                for s in words.shingles(*words.hashed(data, offsets), width):
                    keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    first.append(s[np.argsort(counts[_slot(s)], kind="stable")[:keep]])
                    sizes.append(len(s))
                ends = np.cumsum([0, *map(len, first)], dtype=np.int32)
                grams = pa.ListArray.from_arrays(ends, np.concatenate(first).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), pa.array(sizes, pa.int64()), grams], ["id", "size", "grams"])

    return run


def _meet(percent: int):
    """For rows that share an n-gram, sorted by size, edges that connect those with like signatures."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "block"):
            ids, sizes, column = batch["id"].to_numpy(), batch["size"].to_numpy(), batch["signature"].cast(pa.large_binary())
            places = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
            data, widths = np.frombuffer(column.buffers()[2], dtype=np.uint8), np.diff(places)
            root = np.arange(len(ids))
            for a, b in zip(cuts[:-1], cuts[1:]):
                # search outwards from one row at a time; rows already reached are not compared again
                rest = np.arange(a, b)
                while len(rest) > 1:
                    start, reached, rest = rest[0], [rest[0]], rest[1:]
                    while reached and len(rest):
                        row = reached.pop()
                        sign, size, others = data[places[row] : places[row + 1]], sizes[row], sizes[rest]
                        at = int(np.searchsorted(others, -(-percent * size // 100)))
                        end = int(np.searchsorted(others, 100 * size // percent, side="right"))
                        hit = np.zeros(len(rest), dtype=bool)
                        while at < end:
                            # larger sets have longer signatures, so that those of one length are neighbours
                            width, first = widths[rest[at]], rest[at]
                            to = at + int(np.searchsorted(widths[rest[at:end]], width, side="right"))
                            signs = data[places[first] : places[rest[to - 1] + 1]].reshape(-1, width)[rest[at:to] - first]
                            hit[at:to] = alike(signs, sign, others[at:to], size, percent)
                            at = to
                        root[rest[hit]] = start
                        reached += rest[hit].tolist()
                        rest = rest[~hit]
            edges = np.unique(np.stack([ids[root], ids])[:, root != np.arange(len(ids))], axis=1)
            yield pa.RecordBatch.from_pydict({"a": edges[0], "b": edges[1]})

    return run


def _meetings(rare: DataFrame) -> DataFrame:
    """One n-gram for each group of ids that share any: columns gram, total (weight of the group).

    Groups are told apart by their number, smallest and largest id, and 64 bits of summed hashes.
    """
    hashed = F.xxhash64("id")
    shared = rare.groupBy("gram").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
        F.sum(F.shiftright(hashed, 32)).alias("first"), F.sum(hashed.bitwiseAND((1 << 32) - 1)).alias("last"),
        F.sum(1 + F.col("size") / 8192).alias("total"),
    )
    return shared.where("n > 1").groupBy("n", "low", "high", "first", "last").agg(F.min("gram").alias("gram"), F.max("total").alias("total")).select("gram", "total")


class PrefixTree:
    """Sets of ranked tokens, each stored as the path of its tokens in ascending order.

    Nodes with one child are merged with it.  Nodes are kept level by level in flat arrays,
    so one walk step handles all nodes of a level that are still open.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i4").tobytes())
        self.levels = []
        spans = [(0, len(order), 0, -1)]  # sets order[a:b] share their first `depth` tokens
        shared = np.zeros(len(order) + 1, dtype=np.int64)
        for k in range(1, len(order)):
            x, y = sets[order[k - 1]], sets[order[k]]
            n = min(len(x), len(y))
            differ = np.flatnonzero(x[:n] != y[:n])
            shared[k] = differ[0] if len(differ) else n
        while spans:
            tokens, nodes, below = [], [], []
            for a, b, depth, parent in spans:
                while a < b:
                    # the next child: sets that agree on the token after `depth`
                    rest = np.flatnonzero(shared[a + 1 : b] <= depth)
                    end = a + 1 + int(rest[0]) if len(rest) else b
                    first = sets[order[a]]
                    reach = int(shared[a + 1 : end].min()) if end > a + 1 else len(first)
                    sizes = [len(sets[i]) for i in order[a:end]]
                    here = a
                    while here < end and len(sets[order[here]]) == reach:
                        here += 1
                    tokens.append(first[depth:reach])
                    nodes.append((parent, reach, min(sizes), max(sizes), a, here))
                    if here < end:
                        below.append((here, end, reach, len(nodes) - 1))
                    a = end
            starts = np.cumsum([0, *map(len, tokens)])
            self.levels.append((np.concatenate(tokens), starts, np.array(nodes, dtype=np.int64)))
            spans = below
        self.order = np.array(order)

    def similar(self, probe: np.ndarray, present: np.ndarray, percent: int) -> np.ndarray:
        """Indexes of the stored sets that reach the similarity with ``probe``.

        ``present`` marks the probe's tokens among all ranks.
        """
        size, found, above, alive = len(probe), [], np.zeros(1, dtype=np.int64), np.ones(1, dtype=bool)
        for tokens, starts, nodes in self.levels:
            parent, depth, shortest, longest = nodes[:, 0], nodes[:, 1], nodes[:, 2], nodes[:, 3]
            open_ = np.flatnonzero(alive[parent])
            if len(open_) < len(nodes) // 2:
                lengths = starts[open_ + 1] - starts[open_]
                ends = np.cumsum(lengths)
                at = np.repeat(starts[open_] - ends + lengths, lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
                hits = np.concatenate(([0], np.cumsum(present[tokens[at]], dtype=np.int64)))
                gained = hits[ends] - hits[ends - lengths]
            else:
                hits = np.concatenate(([0], np.cumsum(present[tokens], dtype=np.int64)))
                gained = hits[starts[open_ + 1]] - hits[starts[open_]]
            overlap = np.zeros(len(nodes), dtype=np.int64)
            overlap[open_] = above[parent[open_]] + gained
            # what the probe still has after the node's last token, and what the longest set below has
            last = tokens[starts[1:] - 1]
            left = np.minimum(size - np.searchsorted(probe, last[open_], side="right"), longest[open_] - depth[open_])
            best = overlap[open_] + left
            able = (100 + percent) * best >= percent * (size + shortest[open_])
            alive = np.zeros(len(nodes), dtype=bool)
            alive[open_[able]] = True
            for k in open_[able & (nodes[open_, 5] > nodes[open_, 4])]:
                if (100 + percent) * overlap[k] >= percent * (size + depth[k]):
                    found.append(self.order[nodes[k, 4] : nodes[k, 5]])
            above = overlap
            if not alive.any():
                break
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def linked_sets(sets: list[np.ndarray], counts: np.ndarray, percent: int, side: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set that has any, the indexes of the other sets similar to it.

    With ``side`` (1 or 2), only sets of different sides are compared, each pair from both ends.
    """
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    rank = np.empty(len(tokens), dtype=np.int32)
    rank[np.lexsort((tokens, -counts[_slot(tokens)]))] = np.arange(len(tokens), dtype=np.int32)
    ends = np.cumsum([0, *map(len, sets)])
    ranked = [np.sort(rank[place[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
    present = np.zeros(len(tokens), dtype=np.uint8)
    halves = [np.arange(len(sets))] if side is None else [np.flatnonzero(side == 1), np.flatnonzero(side == 2)]
    for k, stored in enumerate(halves):
        if not len(stored):
            continue
        tree = PrefixTree([ranked[i] for i in stored])
        for i in halves[0] if side is None else halves[1 - k]:
            present[ranked[i]] = 1
            near = stored[tree.similar(ranked[i], present, percent)]
            present[ranked[i]] = 0
            near = near[near != i]
            if len(near):
                yield int(i), near


def _compare(counts: np.ndarray, width: int, percent: int):
    """Per block, each set with links: how many texts it is linked with, and its local component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches, "block"):
            for a, b in zip(cuts[:-1], cuts[1:]):
                block = batch.slice(a, b - a)
                ids, copies, side = (block[c].to_numpy() for c in ("id", "copies", "side"))
                sets = []
                for _, _, data, offsets in words.pieces(block["text"]):
                    sets += words.shingles(*words.hashed(data, offsets), width)
                component, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
                for i, near in linked_sets(sets, counts, percent, side if side.any() else None):
                    links[i] = copies[near].sum()
                    met = np.unique(component[np.append(near, i)])
                    if len(met) > 1:
                        component[np.isin(component, met)] = met[0]
                some = np.flatnonzero(links)
                if len(some):
                    smallest = np.full(len(ids), np.iinfo(np.int64).max)
                    np.minimum.at(smallest, component, ids)
                    yield pa.RecordBatch.from_pydict({"id": ids[some], "root": smallest[component[some]], "links": links[some]})

    return run


def ngram_jaccard_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of characters other than white space, ASCII letters lowered.  Returns one
    row per input row: the id, ``n_shingles`` (size of its set), ``component_id`` (smallest id
    reachable by links, itself included) and ``n_links`` (other texts linked directly).  A null
    or wordless text has an empty set and links with nothing; one with fewer than ``width``
    words has its whole sequence as its only n-gram.  Rows with a null id are returned with a
    null component and take no part.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    with Scratch(spark) as scratch, small_batches(spark):
        described = scratch.keep(
            texts.mapInArrow(_describe(width), "id long, size long, digest binary, signature binary, slot int, part binary"), "ngram-sets"
        )
        counts = summed(described.where("slot is not null").select("slot", "part"), 1 << SKETCH_BITS, "int64")
        sizes = described.where("slot is null").select("id", "size", "digest")
        classes = scratch.keep(
            described.where("id is not null and size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature")),
            "ngram-classes",
        )

        # only the first text of each class takes part from here; the ids of its copies tell the others
        # apart, so that nearly no text has to be joined with the classes
        known = texts.where("id is not null")
        copies = scratch.keep(
            described.where("id is not null and size > 0").select("id").join(classes.select("id"), "id", "left_anti"), "ngram-copies"
        )
        firsts, doubtful = surely_unlisted(known, copies, "id"), perhaps_listed(perhaps_listed(known, copies, "id"), classes, "id")
        firsts, doubtful = (rows.mapInArrow(_rarest(counts, width, percent), "id long, size long, grams array<long>") for rows in (firsts, doubtful))
        rare = scratch.keep(
            firsts.unionByName(doubtful.join(classes.select("id"), "id", "left_semi")).select("id", "size", F.explode("grams").alias("gram")),
            "ngram-prefixes",
        )
        shared = scratch.keep(rare.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "shared-ngrams")
        meetings = scratch.keep(_meetings(perhaps_listed(rare, shared, "gram")), "ngram-meetings")
        meeting = (
            dealt(perhaps_listed(rare, meetings, "gram").select("id", "gram"), meetings, "gram", BLOCK_ROWS)
            .join(classes.select("id", "size", "signature"), "id")
            .select("block", "id", "size", "signature")
        )
        groups = connected_components(
            meeting.repartition("block").sortWithinPartitions("block", "size", "id").mapInArrow(_meet(percent), "a long, b long")
        )
        candidates = groups.join(classes.select("id", "size", "copies"), "id")
        blocks = dealt(candidates, candidates.groupBy("component").agg(F.sum("size").alias("total")), "component", BLOCK_NGRAMS)
        linked = scratch.keep(
            perhaps_listed(texts, groups, "id")
            .join(blocks.select("id", "copies", "block", "side"), "id")
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(_compare(counts, width, percent), "id long, root long, links long"),
            "ngram-links",
        )
        components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
        links = linked.groupBy("id").agg(F.sum("links").alias("links"))
        found = classes.select("digest", "id", "copies").join(links, "id", "left").join(components, "id", "left")
        out = sizes.join(found.withColumnRenamed("id", "class"), "digest", "left").select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id")).alias("component_id"),
            F.when(F.col("id").isNull() | F.col("copies").isNull(), F.lit(0)).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        return materialize(out, "ngram-join")

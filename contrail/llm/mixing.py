"""Mix sources of documents to target weights, where documents may belong to several sources.

Documents are summed by membership pattern.  A min-cost flow routes the words of each pattern to
the sources it belongs to, where every further repetition of a pattern's words costs more.
Then documents are taken in seeded order until each pattern has given what the flow asks of it.
"""

from __future__ import annotations

import math
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.sources.tables import Scratch, materialize

#: Ranges of the seeded order in which words are summed before the exact running sum.
RANGES = 1024

#: A document with more than this share of its pattern's words goes first or last, so that the cut falls between smaller ones.
LARGE = 0.02


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, repeats: int) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources by code point, null last, take ``weights`` in turn and divide ``share`` of all words.
    A target stops at ``repeats`` times its source; the excess goes to the others by weight.
    """
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle(weights)))
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: dict[str, tuple[int, list]], targets: dict, repeats: int) -> dict[tuple[str, object], int]:
    """Words that each pattern (its words, its sources) gives to each source, at the least cost.

    The k-th repetition of a pattern's words costs k a word.  Found by cheapest augmenting
    paths; an edge may carry less later, which undoes earlier choices.
    """
    edges: list[list] = []  # from, to, capacity left, cost; edge k ^ 1 is the way back
    out: dict[object, list[int]] = {}

    def connect(a, b, capacity, cost):
        for end in ([a, b, capacity, cost], [b, a, 0, -cost]):
            out.setdefault(end[0], []).append(len(edges))
            edges.append(end)

    for pattern, (words, sources) in patterns.items():
        for k in range(repeats):
            connect("start", ("pattern", pattern), words, k)
        for s in sources:
            connect(("pattern", pattern), ("source", s), repeats * words, 0)
    for s, wanted in targets.items():
        connect(("source", s), "end", round(wanted), 0)
    while "start" in out:
        cost, way, queue = {"start": 0}, {}, ["start"]
        for node in queue:
            for k in out[node]:
                _, to, capacity, price = edges[k]
                if capacity > 0 and cost[node] + price < cost.get(to, math.inf):
                    cost[to], way[to] = cost[node] + price, k
                    queue.append(to)
        if "end" not in cost:
            break
        path, node = [], "end"
        while node != "start":
            path.append(way[node])
            node = edges[way[node]][0]
        flow = min(edges[k][2] for k in path)
        for k in path:
            edges[k][2] -= flow
            edges[k ^ 1][2] += flow
    return {(e[0][1], e[1][1]): edges[k + 1][2] for k, e in enumerate(edges[::2]) for k in [2 * k] if e[0][0] == "pattern" and edges[k + 1][2]}


def mix_sources(
    docs: DataFrame, sources_column: str = "sources", id_column: str = "doc_id", text_column: str = "text",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0,
) -> DataFrame:
    """How often each document is taken, so that every source comes near its target.

    ``sources_column`` is an array of the sources that a document belongs to; null entries are one
    source of their own, and an empty or null array counts as that source.  Returns one row per
    row of ``docs``: the id, ``size`` (its words; a null text has none), ``source_size`` and
    ``target`` (of its first source, in words), ``copies`` (0 to ``repeats``) and ``taken`` (size times
    copies).  Only whole documents are taken, in an order that ``seed`` fixes.  The driver
    holds one row for each distinct pattern of sources.
    """
    spark = docs.sparkSession
    belongs = F.array_sort(F.array_distinct(F.coalesce(F.col(sources_column).cast("array<string>"), F.array(F.lit(None).cast("string")))))
    belongs = F.when(F.size(belongs) == 0, F.array(F.lit(None).cast("string"))).otherwise(belongs)
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    with Scratch(spark) as scratch:
        rows = scratch.keep(
            docs.select(F.col(id_column).alias("id"), words.alias("size"), belongs.alias("sources"))
            .withColumn("pattern", F.to_json("sources"))
            .withColumn("order", F.xxhash64(F.lit(seed), "id", "size")),
            "mix-sizes",
        )
        found = rows.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
        patterns = {r["pattern"]: (r["size"], list(r["sources"])) for r in found}
        sizes: dict = {}
        for size, names in patterns.values():
            for s in names:
                sizes[s] = sizes.get(s, 0) + size
        targets = source_targets(sizes, list(weights), share, repeats) if sizes else {}
        given: dict[str, int] = {}
        for (pattern, _), flow in route(patterns, targets, repeats).items():
            given[pattern] = given.get(pattern, 0) + flow
        plan = spark.createDataFrame(
            [
                (p, size, *divmod(given.get(p, 0), max(size, 1)), sizes[names[0]], float(targets[names[0]]))
                for p, (size, names) in patterns.items()
            ],
            "pattern string, total long, rounds long, rest long, source_size long, target double",
        )
        # every document is taken `rounds` times; the rest comes from a running sum of words in seeded
        # order, first over ranges of the order and then inside each
        large = F.col("size") > LARGE * F.col("total")
        rows = rows.join(F.broadcast(plan), "pattern").withColumn("range", F.when(~large, F.pmod("order", F.lit(RANGES))).cast("int"))
        words_of = rows.groupBy("pattern", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        small = F.sum(F.when(F.col("range").isNotNull(), F.col("words")).otherwise(0)).over(Window.partitionBy("pattern"))
        place = F.coalesce("range", F.when(F.col("small") < F.col("rest"), -1).otherwise(RANGES))
        earlier = Window.partitionBy("pattern").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            words_of.withColumn("small", small)
            .withColumn("place", place)
            .select("pattern", F.coalesce("range", F.lit(-1)).alias("range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
        )
        inside = Window.partitionBy("pattern", "range").orderBy(F.when(F.col("range") < 0, -F.col("size")), "order", "id").rowsBetween(Window.unboundedPreceding, 0)
        middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
        copies = F.col("rounds") + F.when(middle < F.col("rest"), 1).otherwise(0)
        taken = rows.fillna(-1, ["range"]).join(starts, ["pattern", "range"]).withColumn("copies", copies.cast("int"))
        return materialize(
            taken.select(F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")), "mix"
        )

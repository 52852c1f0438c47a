"""Search for the smallest sets of columns that identify a row."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import Scratch

#: Sets are first tried on one of so many parts of the rows, in which most sets that are no key already show it.
PARTS = 16

#: Values that a task counts at once, over all its sets.
TASK_VALUES = 1 << 21


def _dealt(sets: list[tuple[str, ...]], values: dict[str, int]) -> dict[str, list[tuple[str, ...]]]:
    """The sets by a column that each holds: few columns in all, and such as have many ``values``."""
    dealt = {}
    while sets:
        column = max(values, key=lambda c: (sum(c in s for s in sets) * min(values[c], 1000), values[c]))
        dealt[column] = [s for s in sets if column in s]
        sets = [s for s in sets if column not in s]
    return dealt


def clashing_rows(rows: DataFrame, sets: list[tuple[str, ...]], values: dict[str, int], total: int, parts: int = 1) -> DataFrame:
    """Per set of columns (its place in ``sets``), how many rows share its values with another row; no row if none does.

    Rows with equal values in a set are equal in each of its columns.  So the rows are shuffled once by a
    column, and all sets that hold it are counted where the rows are.  With ``parts``, only rows whose
    value of that column falls into the first part are counted: at least so many clash in all.
    """
    counts = []
    for column, held in _dealt(sets, values).items():
        used = sorted({c for s in held for c in s})

        def digest(seed: int, s: tuple[str, ...]) -> Column:
            return reduce(Column.bitwiseXOR, [F.col(f"_{seed}_{used.index(c)}") for c in s])

        tasks = max(rows.sparkSession.sparkContext.defaultParallelism, total * len(held) // parts // TASK_VALUES)
        near = rows.select(*used).where(F.pmod(F.xxhash64(F.lit(0), column), F.lit(parts)) == 0).repartition(tasks, column)
        hashed = near.select(F.col(column).alias("_at"), *[
            F.xxhash64(F.lit(seed), F.lit(k), c, F.col(c).isNull()).alias(f"_{seed}_{k}") for seed in (1, 2) for k, c in enumerate(used)
        ])
        each = hashed.select("_at", F.inline(F.array(*[
            F.struct(F.lit(sets.index(s)).alias("_set"), digest(1, s).alias("_a"), digest(2, s).alias("_b")) for s in held
        ])))
        counts.append(each.groupBy("_at", "_set", "_a", "_b").agg(F.count("*").alias("_n")).where("_n > 1").select("_set", "_n"))
    return reduce(DataFrame.unionAll, counts).groupBy("_set").agg(F.sum("_n").alias("_n"))


def minimal_keys(rows: DataFrame, columns: list[str], tolerance: float = 0.001) -> DataFrame:
    """Every set of ``columns`` on which at most a share ``tolerance`` of ``rows`` clashes, and no smaller set within it.

    NULL equals NULL.  If too many rows clash in one part of them, a set is no key, and neither is any set
    within it.  The others are counted over all rows, smaller ones first, so that no key is taken from a part.
    """
    spark, keys = rows.sparkSession, {}
    with Scratch(spark) as scratch:
        rows = scratch.keep(rows.select(*columns), "key-columns")
        total, *distinct = rows.agg(F.count("*"), *[F.approx_count_distinct(c) for c in columns]).first()
        most, values = tolerance * total, dict(zip(columns, distinct))
        sets = [s for size in range(1, len(columns) + 1) for s in combinations(columns, size)] if total else []

        def clashing(sets: list[tuple[str, ...]], parts: int = 1) -> dict[tuple[str, ...], int]:
            return dict.fromkeys(sets, 0) | {sets[r["_set"]]: r["_n"] for r in clashing_rows(rows, sets, values, total, parts).collect()}

        left = clashing(sets, PARTS) if sets else {}
        refuted = [set(s) for s, n in left.items() if n > most]
        while left := {s: n for s, n in left.items() if not any(set(s) <= r for r in refuted) and not any(set(k) <= set(s) for k in keys)}:
            likely = [set(s) for s, n in left.items() if n * PARTS <= most]
            found = clashing([s for s in left if not any(k < set(s) for k in likely)])
            keys |= {s: n for s, n in found.items() if n <= most}
            refuted += [set(s) for s, n in found.items() if n > most]
    smallest = [(", ".join(s), len(s), n) for s, n in keys.items() if not any(set(k) < set(s) for k in keys)]
    return spark.createDataFrame(smallest, "KeyColumns string, Size int, ClashingRows long")

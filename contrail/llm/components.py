"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each vertex of ``edges`` (a, b): columns id, component.

    Each round, every vertex with a smaller neighbour points to its smallest one; pointers
    are followed to their roots by repeated self-joins, and the edges are redrawn between
    roots.  At least half of the vertices of every remaining component disappear per
    round at the usual shapes (stars, cliques), and only ids are ever joined.  Edges
    with a null end and loops link nothing.
    """
    with Scratch(edges.sparkSession) as scratch:
        left = scratch.keep(
            edges.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(), "edges"
        )
        labels = None
        while not left.isEmpty():
            roots = scratch.keep(left.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("root")), "roots")
            while True:
                above = roots.select(F.col("id").alias("root"), F.col("root").alias("above"))
                if roots.join(above, "root", "left_semi").isEmpty():
                    break
                roots = scratch.keep(
                    roots.join(above, "root", "left").select("id", F.coalesce("above", "root").alias("root")), "roots"
                )
            for end in ("low", "high"):
                left = left.join(roots.withColumnRenamed("id", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
            left = scratch.keep(
                left.where("low <> high").select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct(),
                "edges",
            )
            if labels is None:
                labels = roots
            else:
                later = roots.select(F.col("id").alias("root"), F.col("root").alias("later"))
                labels = labels.join(later, "root", "left").select("id", F.coalesce("later", "root").alias("root")).unionByName(roots)
        if labels is None:
            return materialize(edges.sparkSession.createDataFrame([], "id long, component long"), "components")
        both = labels.select("id", F.col("root").alias("component"))
        return materialize(both.unionByName(both.select(F.col("component").alias("id"), "component").distinct()), "components")

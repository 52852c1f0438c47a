"""Spelling variants of names, and the one spelling that reports should use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import materialize

#: Accented letters and the plain ones that stand for them.
ACCENTED, PLAIN = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ", "aaaaaaceeeeiiiinoooooouuuuyy"

#: A slightly different name is a misspelling if the other one is at least so many times as frequent.
TIMES = 10

#: Names with fewer letters and digits than this are variants only if these are equal.
SHORTEST = 6


def plain_name(name: Column) -> Column:
    """A name's letters and digits in lower case, without accents."""
    return F.regexp_replace(F.translate(F.lower(name), ACCENTED, PLAIN), r"[^\p{L}\p{N}]+", "")


def name_variants(names: DataFrame) -> DataFrame:
    """The spelling to use for every name of ``names`` (Kind, Area, Name, Rows).

    Names of one kind and area are variants when they differ in case, accents, blanks or punctuation
    only, or when one letter is missing, added, changed or swapped with its neighbour and the other
    spelling is far more frequent: two towns with similar names both keep theirs.  The most frequent
    spelling wins.  Similar names meet by what is left when one letter is taken out, so that no two
    others are compared.  Blank names are left out.

    Returns ``Kind``, ``Area``, ``Name``, ``Rows``, ``SettledName`` and ``IsVariant``.
    """
    trimmed = F.trim(F.regexp_replace("Name", r"\s+", " "))
    spelt = names.withColumn("_plain", plain_name(trimmed)).where("_plain <> ''").groupBy("Kind", F.coalesce("Area", F.lit("")).alias("Area"), "_plain", "Name")
    spelt = materialize(spelt.agg(F.sum("Rows").alias("Rows")), "names")
    group = ["Kind", "Area", "_plain"]
    best = F.max_by(trimmed, F.struct("Rows", trimmed))
    groups = materialize(spelt.groupBy(*group).agg(best.alias("_best"), F.sum("Rows").alias("_rows")), "name-groups")

    letters = F.sequence(F.lit(1), F.length("_plain"))
    without = F.transform(letters, lambda k: F.concat(F.substring("_plain", F.lit(1), k - 1), F.substring("_plain", k + 1, F.length("_plain"))))
    keys = groups.where(F.length("_plain") >= SHORTEST).withColumn("_key", F.explode(F.array_distinct(F.concat(F.array("_plain"), without))))
    others = keys.select("Kind", "Area", "_key", F.col("_plain").alias("_other"), F.col("_rows").alias("_more"))
    similar = keys.join(others, ["Kind", "Area", "_key"]).where((F.col("_more") >= TIMES * F.col("_rows")) & (F.levenshtein("_plain", "_other") <= 2))
    parents = materialize(similar.groupBy(*group).agg(F.max_by("_other", F.struct("_more", "_other")).alias("_parent")), "name-parents")
    # each step leads to a name at least ten times as frequent, so that sixteen steps reach the last one
    for _ in range(4):
        above = parents.select("Kind", "Area", F.col("_plain").alias("_parent"), F.col("_parent").alias("_above"))
        parents = parents.join(above, ["Kind", "Area", "_parent"], "left").select(*group, F.coalesce("_above", "_parent").alias("_parent"))

    top = spelt.join(parents, group, "left").withColumn("_top", F.coalesce("_parent", "_plain"))
    settled = groups.select("Kind", "Area", F.col("_plain").alias("_top"), F.col("_best").alias("SettledName"))
    return top.join(settled, ["Kind", "Area", "_top"]).select("Kind", "Area", "Name", "Rows", "SettledName", (F.col("Name") != F.col("SettledName")).alias("IsVariant"))

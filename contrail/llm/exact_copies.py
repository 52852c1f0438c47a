"""Find texts that are equal but for white space, in three steps that no frequent text can overload.

1. Within each task, rows with the same text are combined: the best row and a count remain.
2. What tasks have left of a text is spread over salted groups and combined there.
3. The winners of the salted groups are combined over the whole table.

Each step groups by the digest and by the text itself, so that texts are only ever taken for equal
when they are.  A digest that occurs once needs none of this: its text has no copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.marks import perhaps_listed, surely_unlisted
from contrail.sources.tables import Scratch, materialize

#: Groups that the tasks' rows of one text are spread over.
SALTS = 32

#: Texts with at least this share of all rows are joined by broadcast: there can't be more than its inverse.
FREQUENT = 1e-4


def combined(rows: DataFrame) -> DataFrame:
    """One row per text of ``rows`` (digest, content, length, id, row, sha256): ``best`` and ``size``."""
    best = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("nameless"), "id", "row", "sha256")
    salted = rows.select("digest", "content", best.alias("best"), F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("salt"))
    # the rows that a task holds of a text have one salt, so its partial aggregate leaves one of them
    merged = salted.groupBy("digest", "salt", "content").agg(F.min("best").alias("best"), F.count("*").alias("size"))
    return merged.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("size").alias("size"))


def _with_groups(rows: DataFrame, groups: DataFrame, frequent: int) -> DataFrame:
    """Join each row with its group; those of frequent texts stay where they are."""
    few, many = F.broadcast(groups.where(F.col("size") >= frequent)), groups.where(F.col("size") < frequent)
    return rows.join(few, "sha256").unionByName(rows.join(few, "sha256", "left_anti").join(many, "sha256"))


def exact_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Groups of rows whose texts are equal after white space (ASCII space, tab to carriage return) is deleted.

    Returns one row per input row: the id; ``keep_id``, the id of the row that stays for its group,
    that with the most characters in the original text, of equals the smallest id; ``group_size``;
    ``kept``, whether this is that row; ``text_sha256``, lower-case hex of the text without white
    space.  Null texts count as empty.  A row without an id only stays if no row as long has one.
    Of rows that repeat id and text one is kept.  Other columns of ``docs`` are ignored.

    ``digest`` is a short value that tells most texts apart.  Texts are compared in full, so that it
    may collide, as 64 bits do in a large corpus; the SHA-256 then names each row's group.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    content = F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")
    texts = docs.select(F.col(id_column).alias("id"), F.length(text).alias("length"), content.alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content"))).withColumn("sha256", F.unhex(F.sha2("content", 256)))
    with Scratch(docs.sparkSession) as scratch:
        known = scratch.keep(texts.select("id", "digest", "sha256"), "text-digests")
        repeated = scratch.keep(known.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "repeated-digests")
        single = surely_unlisted(known, repeated, "digest").select(
            "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha256"
        )
        rows = scratch.keep(perhaps_listed(texts, repeated, "digest").withColumn("row", F.monotonically_increasing_id()), "copied-texts")
        groups = scratch.keep(combined(rows).select("best.sha256", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "size"), "text-groups")
        found = _with_groups(rows.select("id", "row", "sha256"), groups, max(2, int(FREQUENT * known.count()))).select(
            "id", "keep_id", F.col("size").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"), "sha256"
        )
        out = single.unionByName(found).select(
            F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256")
        )
        return materialize(out, "exact-copies")

"""Joins of long texts with a list of ids, in which texts without a partner aren't shuffled.

The listed ids are marked in a bitmap of bounded size, which every task can hold.  A row whose
bit isn't set has no partner for sure; only the others take part in the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits, at least and at most: 8 to 128 MB, so that up to some 100 million ids
#: leave most bits unset.  With more ids than bits, most rows are shuffled; results are the same.
MARK_BITS, MOST_BITS = 26, 30


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Adds ``_marked``: false only where the row's key isn't in ``ids`` for sure."""
    wanted = (8 * ids.count()).bit_length()
    place = F.shiftrightunsigned(F.xxhash64(key), 64 - min(max(MARK_BITS, wanted), MOST_BITS))
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left")
    return joined.select(*rows.columns, held.alias("_marked"))


def perhaps_listed(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose key isn't in ``ids``; none that is gets lost."""
    return _marked(rows, ids, key).where("_marked").drop("_marked")


def surely_unlisted(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows that ``perhaps_listed`` leaves out: none of their keys is in ``ids``."""
    return _marked(rows, ids, key).where("not _marked").drop("_marked")


def not_listed(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Exactly the rows whose key isn't in ``ids``; a null key is in no list."""
    marked = _marked(rows, ids, key)
    rest = marked.where("_marked").join(ids.select(key), key, "left_anti")
    return marked.where("not _marked").unionByName(rest).select(*rows.columns)

"""Ids, means, merger chains and airport codes at the edges where they once went wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.dimensions import carrier_family
from contrail.operators.profiling import approx_distinct_profile
from contrail.operators.quality import sequence_ids
from contrail.operators.stats import exact_mean


def test_sequence_ids_are_gapless_over_many_partitions(spark, tmp_path):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    sequence_ids(rows, "number", ["key", "wide"]).write.parquet(str(tmp_path / "numbered"))
    stored = spark.read.parquet(str(tmp_path / "numbered"))
    found = stored.agg(F.count("*"), F.countDistinct("number"), F.min("number"), F.max("number"), F.countDistinct("key")).first()
    assert tuple(found) == (300_000, 300_000, 1, 300_000, 300_000)


def test_means_are_rounded_once(spark):
    rows = spark.createDataFrame([(2_400_220, 20_001), (1, 8), (-1, 8), (5, 0), (None, 3)], "total long, n long")
    assert [str(r[0]) for r in rows.select(exact_mean(F.col("total"), F.col("n"))).collect()] == ["120.00", "0.13", "-0.13", "None", "None"]


def test_merger_chains_are_followed_to_the_end(spark):
    columns = "CarrierID int, Code string, MergedInto string, ActiveThrough date"
    chain = [(k, f"C{k}", f"C{k + 1}" if k < 12 else None, "2004-01-01" if k < 12 else None) for k in range(1, 13)]
    rows = spark.createDataFrame(chain, columns.replace("date", "string")).withColumn("ActiveThrough", F.to_date("ActiveThrough"))
    assert {r.FamilyID for r in carrier_family(rows).collect()} == {12}
    with pytest.raises(ValueError):
        carrier_family(rows.withColumn("MergedInto", F.coalesce("MergedInto", F.lit("C1")))).collect()


def test_distinct_profile_is_exact_for_small_sets(spark):
    rows = spark.range(50_000).select((F.col("id") % 1000).alias("few"), F.col("id").alias("many"))
    found = {r.ColumnName: r.ApproxDistinct for r in approx_distinct_profile(rows).collect()}
    assert found["few"] == 1000 and found["many"] == pytest.approx(50_000, rel=0.02)

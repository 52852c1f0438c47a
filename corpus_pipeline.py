"""Turn a table of documents into a clean, mixed and sharded training corpus.

Each stage takes (spark, documents so far, folder of the other tables) and returns documents.
Ids of documents may be null or repeated, so the first stage numbers the rows that it keeps; the
number is stored with them, and later stages decide and join by it.  The last stage leaves it out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import toxicity
from contrail.llm.decontaminate import find_contamination
from contrail.llm.marks import not_listed
from contrail.llm.mixing import mix_sources
from contrail.llm.ngram_join import ngram_jaccard_join
from contrail.llm.queries import toxicity_labels
from contrail.llm.sharding import shard_documents
from contrail.sources.tables import materialize, read_table


#: The column that tells rows apart, named so that no column of documents is taken for it.
ROW = "_corpus_pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with stored row numbers, unless it has them already."""
    return docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than clean."""
    clean = toxicity.without_toxic(docs, toxicity.train(docs, toxicity_labels(spark, root)))
    return clean.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, one without an id only if all are."""
    docs = numbered(docs)
    linked = ngram_jaccard_join(docs, ROW).where("n_links > 0").select(ROW, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = linked.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    copies = materialize(linked.select(ROW).join(kept.select(ROW), ROW, "left_anti"), "copies")
    return not_listed(docs, copies, ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    docs = numbered(docs)
    leaks = find_contamination(docs, read_table(spark, root, "benchmark"), ROW).select(ROW).distinct()
    return not_listed(docs, leaks, ROW)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    docs = numbered(docs)
    mixed = mix_sources(docs.select(ROW, "text", F.array("source").alias("sources")), id_column=ROW)
    times = mixed.where("copies > 0").select(ROW, F.sequence(F.lit(1), "copies").alias("_corpus_pipeline_copies"))
    return docs.join(times, ROW).select(*docs.columns, F.explode("_corpus_pipeline_copies").alias("_corpus_pipeline_copy")).drop("_corpus_pipeline_copy")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents out to eight shards of near equal bytes."""
    return shard_documents(docs.drop(ROW), shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored before the next one."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

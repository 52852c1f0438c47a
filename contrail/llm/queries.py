"""Each operator over its whole table: functions of (spark, folder that holds the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.centroids import cluster_vectors
from contrail.llm.decontaminate import find_contamination
from contrail.llm.embedding_dedup import embedding_links
from contrail.llm.exact_copies import exact_copies
from contrail.llm.licences import scan_licences
from contrail.llm.main_text import extract_main_text
from contrail.llm.mixing import mix_sources
from contrail.llm.ngram_join import ngram_jaccard_join
from contrail.llm.sharding import shard_documents
from contrail.llm.token_alignment import align_tokenizers
from contrail.llm.toxicity import grade_toxicity, train
from contrail.sources.tables import read_table


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    joined = ngram_jaccard_join(read_table(spark, root, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document so that each source reaches its target weight."""
    docs = read_table(spark, root, "documents")
    mixed = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_labels(spark: SparkSession, root: str) -> DataFrame:
    """Severity grades of labelled documents: 0 clean, 1 toxic."""
    return read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("grade"))


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, root, "documents")
    return grade_toxicity(docs, train(docs, toxicity_labels(spark, root)))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, root, "documents"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, with a checksum of each text."""
    sharded = shard_documents(read_table(spark, root, "documents"), shards=8)
    return sharded.select(
        "doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_copies_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings of a label: cosine of 0.98 or more."""
    return embedding_links(read_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 16 clusters around moving centroids, in whole numbers."""
    return cluster_vectors(read_table(spark, root, "embeddings"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    ``tokenizers`` is the folder of their files, by default that in TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, root, "documents"), *files)


def copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    return exact_copies(read_table(spark, root, "documents"))

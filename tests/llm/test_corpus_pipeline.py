"""The corpus pipeline on rows whose ids are null or repeated. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    leak = prose(900, 30)
    rows = [(k if k % 3 else None, prose(k, 80), "a") for k in range(60)]  # ids missing
    rows += [(500, prose(100 + k, 80), "a") for k in range(10)]  # one id for different texts
    rows += [(600, prose(200, 80), "a")] * 3 + [(None, prose(201, 80), "a")] * 3  # copies that share their id
    rows += [(None, f"{prose(300, 50)} {leak} {prose(301, 50)}", "a")]
    # further columns, with names that stages use for their own results
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "7 AS copies", "8 AS row_number", "'x' AS id", "9 AS component_id", "0 AS toxic", "text AS content")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    # one source is taken one and a half times: every text once or twice
    assert corpus_pipeline.ROW not in found.columns and set(docs.columns) <= set(found.columns)
    assert found.select("copies", "row_number", "component_id").distinct().collect() == [(7, 8, 9)]
    times = Counter((r.doc_id, r.text) for r in found.collect())
    assert set(times) == {(k, t) for k, t, _ in rows[:-1]}
    assert set(times.values()) == {1, 2} and sum(times.values()) == 108


def test_no_documents(spark, tmp_path):
    for name, columns in [("documents", "doc_id long, text string, source string"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

Grades run from 0 (clean) upwards.  One weight per word is shared by all thresholds:
the chance of a grade above k is sigmoid(sum of the weights of the text's words - threshold k).
Weights are never negative: a word can add to the severity, and many harmless words don't
outweigh it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.arrays import slots, summed
from contrail.llm.marks import perhaps_listed
from contrail.sources.tables import Scratch

#: log2 of the number of hashed word features.
FEATURE_BITS = 18

#: Cost of weights while words are selected; a hundredth of it when the selected ones are fitted.
PENALTY = 2e-3

#: Most steps of a fit (about ten are usual), the largest change of a weight in one, and words that join in one.
STEPS, STRIDE, JOINING = 100, 4.0, 500

#: Sets of words that a task takes at once.
SETS = 1024


class OrdinalModel(NamedTuple):
    """Word weights by feature, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, score: np.ndarray) -> np.ndarray:
        """The expected grade: the sum over thresholds of the chance to be above."""
        return _sigmoid(score[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in words.pieces(batch["text"]):
            hashes, first = words.hashed(data, offsets, words.ALPHANUMERIC)
            seen = [np.unique(_features(hashes[i:j])) for i, j in zip(first[:-1], first[1:])]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, seen)], dtype=np.int32), np.concatenate(seen))
            yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), lists], ["id", "features"])


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, and the row of each."""
    return lists.flatten().to_numpy(), lists.value_parent_indices().to_numpy()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs, and in how many of a grade above 0."""
    counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int64)
    for batch in batches:
        feature, row = _entries(batch["features"])
        severe = batch["grade"].to_numpy()[row] > 0
        counts += [np.bincount(f, minlength=1 << FEATURE_BITS) for f in (feature, feature[severe])]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(slots(counts), (pa.int32(), pa.binary()))], ["slot", "part"])


def _sets(rows: DataFrame, chosen: np.ndarray) -> DataFrame:
    """How many texts of each grade hold the same of the ``chosen`` words, given by their places among these."""
    column = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    column[chosen] = np.arange(len(chosen))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature, row = _entries(batch["features"])
            held = column[feature] >= 0
            ends = np.cumsum(np.append(0, np.bincount(row[held], minlength=batch.num_rows)), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.ListArray.from_arrays(ends, column[feature[held]]), batch["texts"]], ["grade", "features", "texts"])

    return rows.mapInArrow(run, "grade int, features array<int>, texts long").groupBy("grade", "features").agg(F.sum("texts").alias("texts"))


def _derivatives(sets: DataFrame, weights: np.ndarray, thresholds: np.ndarray, moving: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The loss over all texts, its slope, and its second derivatives by the ``moving`` weights and the thresholds."""
    n, top, m = len(weights), len(thresholds), len(moving)
    place = np.full(n, -1)
    place[moving] = np.arange(m)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope, bend = np.zeros(1), np.zeros(n + top), np.zeros((m + top, m + top))
        for part in (batch.slice(k, SETS) for batch in batches for k in range(0, batch.num_rows, SETS)):
            word, row = _entries(part["features"])
            times = part["texts"].to_numpy()[:, None]
            above = part["grade"].to_numpy()[:, None] > np.arange(top)
            score = np.bincount(row, weights=weights[word], minlength=len(times))[:, None] - thresholds
            chance = _sigmoid(score)
            loss += (times * (np.logaddexp(0, score) - above * score)).sum()
            error, curve = times * (chance - above), times * chance * (1 - chance)
            slope[:n] += np.bincount(word, weights=error.sum(axis=1)[row], minlength=n)
            slope[n:] -= error.sum(axis=0)
            held, moves = np.zeros((len(times), m)), place[word] >= 0
            held[row[moves], place[word[moves]]] = 1
            bend[:m, :m] += held.T @ (held * curve.sum(axis=1, keepdims=True))
            bend[:m, m:] -= held.T @ curve
            bend[m:, m:] += np.diag(curve.sum(axis=0))
        bend[m:, :m] = bend[:m, m:].T
        keys, parts = slots(np.concatenate([loss, slope, bend.reshape(-1)]))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(parts, pa.binary())], ["slot", "part"])

    total = summed(sets.mapInArrow(run, "slot int, part binary"), 1 + n + top + (m + top) ** 2, "float64")
    return float(total[0]), total[1 : 1 + n + top], total[1 + n + top :].reshape(m + top, m + top)


def _step(slope: np.ndarray, bend: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The change, nowhere below ``least``, that makes slope and second derivatives promise the lowest loss."""
    change, ahead = np.zeros(len(slope)), slope.copy()
    for _ in range(500):
        largest = 0.0
        for k in range(len(slope)):
            new = min(max(change[k] - ahead[k] / (bend[k, k] + 1e-12), least[k]), STRIDE)
            if moved := new - change[k]:
                ahead += moved * bend[k]
                change[k] = new
                largest = max(largest, abs(moved))
        if largest < 1e-9:
            break
    return change


def _fit(sets: DataFrame, texts: int, weights: np.ndarray, thresholds: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The weights and thresholds of least mean loss and ``penalty``, by Newton steps from those given.

    Each step reads all texts once.  Words have a weight of 0 until the slope says that more is better.
    """
    n = len(weights)
    cost = np.append(np.full(n, penalty), np.zeros(len(thresholds)))
    point, best, lowest = np.append(weights, thresholds), None, np.inf
    moving = np.flatnonzero(weights)
    for _ in range(STEPS):
        loss, slope, bend = _derivatives(sets, point[:n], point[n:], moving)
        loss, slope = loss / texts + cost @ point, slope / texts + cost
        if loss > lowest + 1e-12:  # too far
            point = (point + best) / 2
            moving = np.union1d(moving, np.flatnonzero(point[:n]))
            continue
        joining = np.setdiff1d(np.flatnonzero(slope[:n] < -penalty / 1000), moving)
        best, lowest, point = point, loss, point.copy()
        free = np.append(moving, np.arange(n, len(point)))
        least = np.maximum(np.where(free < n, -point[free], -STRIDE), -STRIDE)
        change = _step(slope[free], bend / texts, least)
        point[free] += change
        if -slope[free] @ change < 1e-12 and not len(joining):
            break
        moving = np.union1d(np.flatnonzero(point[:n]), joining[np.argsort(slope[joining], kind="stable")[:JOINING]])
    return point[:n], np.sort(point[n:])


def train(docs: DataFrame, graded: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> OrdinalModel:
    """Fit on all texts of ``docs`` that ``graded`` (id, grade) covers, twice.

    The first fit selects words: ``PENALTY`` sets the weights of idle ones to 0.  The second
    fits those words with a hundredth of it, so that they aren't held below their real weight.
    Words are left out unless at least three texts of a grade above 0 hold them, and at most as many
    of grade 0.  With grade 0 only, every text gets it.  Null grades and ids are left out.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = texts.schema["id"].dataType
    known = graded.select(F.col(id_column).try_cast(key).alias("id"), F.col("grade").cast("int").alias("grade")).where("id is not null and grade is not null")
    weights = np.zeros(1 << FEATURE_BITS)
    with Scratch(docs.sparkSession) as scratch:
        found = perhaps_listed(texts, known, "id").mapInArrow(_words_of, f"id {key.simpleString()}, features array<int>")
        rows = scratch.keep(found.join(known, "id").select("grade", "features"), "labelled-words")
        grades = {r.grade: r["count"] for r in rows.groupBy("grade").count().collect()}
        top, n = max(grades, default=0), sum(grades.values())
        if top <= 0:
            return OrdinalModel(weights, np.full(1, 30.0))
        held, severe = summed(rows.mapInArrow(_count, "slot int, part binary"), 2 << FEATURE_BITS, "int64").reshape(2, -1)
        # the slope of a word in fewer severe texts can't outweigh the penalty
        chosen = np.flatnonzero((severe >= 3) & (2 * severe >= held) & (top * severe >= PENALTY * n))
        sets = scratch.keep(_sets(rows.withColumn("texts", F.lit(1).cast("long")), chosen), "telling-words")
        share = np.array([sum(c for g, c in grades.items() if g > k) for k in range(top)]) / n
        start = np.log(1 / np.clip(share, 1e-9, 1 - 1e-4) - 1)
        selected, thresholds = _fit(sets, n, np.zeros(len(chosen)), start, PENALTY)
        kept = np.flatnonzero(selected)
        if len(kept):
            sets = scratch.keep(_sets(sets, kept), "selected-words")
            weights[chosen[kept]], thresholds = _fit(sets, n, selected[kept], thresholds, PENALTY / 100)
        return OrdinalModel(weights, thresholds)


def _scores(model: OrdinalModel, column: pa.Array) -> np.ndarray:
    """Summed weights of the distinct words of each text."""
    out = [np.zeros(0)]
    for a, b, data, offsets in words.pieces(column):
        hashes, first = words.hashed(data, offsets, words.ALPHANUMERIC)
        features = _features(hashes)
        heavy = np.flatnonzero(model.weights[features])
        text = np.searchsorted(first, heavy, side="right") - 1
        once = np.unique(text.astype(np.int64) << FEATURE_BITS | features[heavy])
        out.append(np.bincount(once >> FEATURE_BITS, weights=model.weights[once & ((1 << FEATURE_BITS) - 1)], minlength=b - a))
    return np.concatenate(out)


def grade_toxicity(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``severity`` (expected grade) and ``toxic`` (a grade above 0 is likelier than not) of every row.

    A null or empty text is scored as one without words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _scores(model, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(model.severity(score)), pa.array(score >= model.thresholds[0])], ["id", "severity", "toxic"]
            )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, severity double, toxic boolean").withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that ``grade_toxicity`` doesn't call toxic."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch[text_column]) < model.thresholds[0]))

    return docs.mapInArrow(run, docs.schema)

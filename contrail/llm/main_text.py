"""Main text of web pages: flat text blocks classified by a small decision tree.

Each block is described by its own word count and link density, those of its neighbours, and the
kind of element it stands in.  The tree is trained on the labelled table below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.html_blocks import Block, text_blocks

FEATURES = ("words", "density", "words before", "density before", "words after", "density after", "article", "surrounding", "heading")

#: Labelled blocks: the features in this order, then 1 for main text.  Outside an article element a
#: block of few words is text between paragraphs and a caption or teaser between links.
LABELLED = """
 1 1.0  0 0.0  1 1.0 0 1 0 0
 6 0.9  1 1.0  8 0.0 0 1 0 0
 9 0.0  1 1.0  8 0.0 0 1 0 0
45 0.0 60 0.0 50 0.0 0 1 0 0
30 0.1 40 0.0  0 0.0 1 1 0 0
60 0.0 25 0.0 12 0.0 1 1 0 0
12 0.0 50 0.0  0 0.0 0 1 0 0
 3 0.0  5 0.0  0 0.0 1 1 1 0
 8 0.0  9 0.0 40 0.0 1 0 1 1
 5 0.0  9 0.0  7 0.0 1 0 1 1
40 0.0  8 0.0 60 0.0 1 0 0 1
 1 0.0 40 0.0 12 0.0 1 0 0 1
 2 0.0  8 0.0  1 1.0 1 0 0 1
70 0.1  1 0.0  9 0.0 1 0 0 1
 9 1.0 30 0.0 30 0.0 1 0 0 1
 4 1.0 50 0.0  4 0.0 1 0 0 1
 2 1.0  2 1.0  3 1.0 1 0 0 1
 3 0.9  2 0.9  2 0.0 1 0 0 1
 1 0.0  3 0.0  2 0.0 1 0 0 1
 4 0.0  4 0.0  0 0.0 1 0 0 1
 3 0.0  2 1.0  0 0.0 1 0 0 1
 5 0.0  2 1.0  2 1.0 1 0 1 1
14 0.0  2 1.0  3 1.0 1 0 0 1
50 0.0 60 0.0 55 0.0 0 0 0 1
35 0.1  6 0.0 45 0.0 0 0 0 1
40 0.0  2 1.0  2 1.0 0 0 0 1
45 0.0  0 0.0 40 0.0 0 0 0 1
60 0.0  3 0.0 50 0.0 0 0 0 1
30 0.0  1 0.0  0 0.0 0 0 0 1
50 0.0  0 0.0  0 0.0 0 0 0 1
25 0.0  4 0.0  2 1.0 0 0 0 1
26 0.0  3 1.0 40 0.0 0 0 0 1
 4 0.0  2 1.0 45 0.0 0 0 1 1
 2 0.0  2 1.0 22 0.0 0 0 1 1
 6 0.0  3 1.0 16 0.0 0 0 1 1
 3 0.0  2 1.0 20 0.0 0 0 0 1
22 0.0  3 1.0  2 1.0 0 0 0 1
24 0.0  2 1.0  0 0.0 0 0 0 1
40 0.0 50 0.0  0 0.0 0 0 0 1
23 0.0 30 0.0  0 0.0 0 0 0 1
30 0.0 40 0.0  2 0.0 0 0 0 1
40 0.0 45 0.0  6 1.0 0 0 0 1
28 0.0  3 0.0  8 1.0 0 0 0 1
35 0.0  7 1.0  9 1.0 0 0 0 1
20 0.0  2 0.0  3 0.0 0 0 0 1
19 0.0  1 1.0 25 0.0 0 0 0 1
 4 0.0 20 0.0  2 1.0 0 0 0 1
 6 0.0 18 0.0 22 0.0 0 0 0 1
 3 0.0  0 0.0 30 0.0 0 0 1 1
 4 0.0  0 0.0 30 0.0 0 0 0 1
 3 0.0  3 1.0 35 0.0 0 0 0 1
22 0.0 48 0.1  3 1.0 0 0 0 1
 6 0.0  2 1.0 40 0.0 0 0 1 1
 7 0.0 30 0.0 35 0.0 0 0 1 1
12 0.0 40 0.0 30 0.0 0 0 0 1
 3 0.0 45 0.0 30 0.0 0 0 0 1
 2 0.0 25 0.0 60 0.0 0 0 0 1
 5 0.0 35 0.1 28 0.0 0 0 0 1
 8 0.0  5 0.0 50 0.0 0 0 0 1
 2 1.0  2 1.0  2 1.0 0 0 0 0
 5 0.8  3 1.0  4 1.0 0 0 0 0
 3 1.0 40 0.0 35 0.0 0 0 0 0
18 0.9 12 0.9 40 0.0 0 0 0 0
40 0.8 30 0.7 30 0.9 0 0 0 0
 3 0.0  2 1.0  2 1.0 0 0 0 0
12 0.0  3 1.0  2 1.0 0 0 0 0
15 0.0  2 1.0  4 1.0 0 0 0 0
 8 0.0 12 1.0 20 1.0 0 0 0 0
16 0.0  6 1.0  9 1.0 0 0 0 0
 5 0.0 25 1.0 30 1.0 0 0 0 0
 2 1.0 24 0.0  2 1.0 0 0 0 0
 3 1.0 50 0.0  3 1.0 0 0 0 0
 2 1.0  3 1.0 40 0.0 0 0 0 0
 1 1.0 30 0.0  0 0.0 0 0 0 0
 3 1.0  2 1.0  4 0.0 0 0 0 0
 9 1.0 22 0.0 24 0.0 0 0 0 0
 4 0.0  3 1.0  0 0.0 0 0 0 0
 2 0.0  3 0.0  2 0.0 0 0 0 0
 5 0.0  4 0.0  0 0.0 0 0 0 0
 4 0.0  3 1.0  2 1.0 0 0 1 0
"""


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A binary tree of (feature, limit, tree up to the limit, tree above it) with 0 or 1 at its leaves."""
    if depth == 0 or len(set(labels.tolist())) == 1:
        return int(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (p := labels[part].mean()) * (1 - p) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, limit, low = best
    below, above = grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)
    return below if below == above else (feature, limit, below, above)


def trained_tree():
    """The tree fitted on the labelled table."""
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(html: str, tree) -> str:
    """The text blocks that the tree takes for main text, joined by single spaces."""
    blocks = text_blocks(html)
    none = Block("", 0, 0, False, False, False)
    kept = []
    for before, block, after in zip([none, *blocks], blocks, [*blocks[1:], none]):
        near = [x for b in (block, before, after) for x in (b.words, b.linked / (b.words or 1))]
        row = (*near, block.article, block.surrounding, block.heading)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return " ".join(kept)


def _extract(tree):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` (its code points) of every page (page_id, url, html).

    A null or empty page has an empty text.  Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract(trained_tree()), "page_id long, url string, text string, n_chars long")

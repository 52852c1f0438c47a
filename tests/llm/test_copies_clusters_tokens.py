"""Exact copies, clusters of vectors and token alignment, against brute force on built and stored rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import centroids as C
from contrail.llm.centroids import cluster_vectors
from contrail.llm.exact_copies import exact_copies
from contrail.llm.perfect_hash import PerfectHash
from contrail.llm.queries import aligned_tokens
from contrail.llm.token_alignment import align_tokenizers
from contrail.sources.tables import read_table


# ---------------------------------------------------------------- exact copies


def grouped_by_hand(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    out = Counter()
    for text, members in groups.items():
        best = min(members)
        for m in members:
            out[m[3], best[3], len(members), sha256(text.encode()).hexdigest()] += 1
    return out


COPIES = [
    (5, "one two"), (3, "onetwo"), (9, "one  two"), (8, "\tone\n two"), (1, "One two"),
    (2, None), (4, ""), (6, " \r\n"), (7, "été "), (10, "été  "), (11, "🙂 " * 3), (12, "🙂🙂🙂"),
    (None, "no id"), (None, "noid"), (13, "x" * 200_000), (14, "x " * 100_000), (15, "alone"),
] + [(100 + k, "many copies") for k in range(500)]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.length(c) % 2])
def test_exact_copies_equal_brute_force_even_when_digests_collide(spark, digest):
    rows = spark.createDataFrame([(i, t, "a column of its own") for i, t in COPIES], "doc_id long, text string, digest string").repartition(7)
    got = exact_copies(rows, digest=digest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == grouped_by_hand(COPIES)
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_copies_keep_one_of_repeated_rows(spark):
    got = exact_copies(spark.createDataFrame([(1, "a b")] * 3 + [(2, "ab")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(1, 1, 4, False), (1, 1, 4, False), (1, 1, 4, True), (2, 1, 4, False)]


def test_exact_copies_of_stored_and_no_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == grouped_by_hand(rows)
    assert exact_copies(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- clusters


def clustered_by_hand(rows, clusters, rounds, scale, dimension):
    """Plain clustering with whole numbers of any size, every vector compared with every centroid."""
    kept = [
        (i, [floor(scale * x) for x in v]) for i, v in rows
        if i is not None and v is not None and len(v) == dimension and all(x is not None and np.isfinite(x) for x in v)
    ]
    start = sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centres = [v for _, v in start]

    def nearest(v):
        away = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
        return away.index(min(away)), min(away)

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[0]].append(v)
        for k, vs in members.items():
            centres[k] = [sum(x) // len(vs) for x in zip(*vs)]
    last = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, k, d in last:
        inertia[k] += d
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in last)


def _clusters(df, **options):
    return sorted(tuple(r) for r in cluster_vectors(df, **options).collect())


def test_clusters_equal_plain_clustering(spark, sf0001):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 4)) + rng.integers(0, 4, size=(900, 1)) * 3).tolist()
    rows = list(enumerate(vectors)) + [
        (900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4),
        (905, [0.0] * 4), (906, [0.0] * 4), (7, vectors[7]), (7, [9.0] * 4), (None, [0.0] * 4),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    for clusters, rounds in [(12, 6), (1, 2)]:
        assert _clusters(df, clusters=clusters, rounds=rounds, dimension=4) == clustered_by_hand(rows, clusters, rounds, 64, 4)
    stored = read_table(spark, sf0001, "embeddings")
    by_hand = clustered_by_hand([(r.vec_id, r.embedding) for r in stored.collect()], 16, 3, 64, 64)
    assert _clusters(stored) == by_hand


def test_fewer_vectors_than_clusters_equal_ones_and_none(spark):
    same = spark.createDataFrame([(k, [1.0, -1.0]) for k in range(5)], "vec_id long, embedding array<float>")
    assert [r[1:3] for r in _clusters(same, dimension=2)] == [(0, 0)] * 5
    assert _clusters(same.limit(0), dimension=2) == [] == _clusters(same, dimension=3)


def test_only_vectors_with_an_expired_gap_are_compared_again(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(200, 3)) * 20, rng.normal(size=(200, 3)) * 20 + 1000]).astype("i4")
    centres = np.array([[0, 0, 0], [1000, 1000, 1000]])
    best, _, gap = C.nearest(vectors.astype(np.int64), centres)
    heaps = [sorted((g, p) for p, (g, b) in enumerate(zip(gap.tolist(), best.tolist())) if b == k) for k in (0, 1)]
    block = C.Block(np.arange(400), vectors, heaps)
    moved = centres + np.array([[5, 0, 0], [0, 0, 5]])
    assert len(block.expired(C._moved(centres, moved))[0]) == 0
    assert len(block.expired(C._moved(centres, centres + 900))[0]) == 400


# ---------------------------------------------------------------- token alignment


def aligned_by_hand(rows, folder):
    """Whole texts encoded at once, counted with plain dictionaries."""
    from contrail.llm.token_alignment import TokenizerPair

    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        both = TokenizerPair(f.read(), g.read())
    links, written, sizes = {}, {}, {}
    for i, text in rows:
        links[i], written[i], sizes[i] = [], "", (0, 0)
        if not text:
            continue
        a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
        ends = []
        for ids, parts in ((a, both.bytes_a), (b, both.bytes_b)):
            assert both.a.get_vocab_size() == 50257
            if b"".join(parts[k] for k in ids) != (" " + text).encode():
                break
            ends.append({int(e): n for n, e in enumerate(np.cumsum([len(parts[k]) for k in ids]), 1)})
        else:
            x = y = 0
            groups = []
            for e in sorted(ends[0].keys() & ends[1].keys()):
                groups.append(",".join(map(str, a[x : ends[0][e]])) + "|" + ",".join(map(str, b[y : ends[1][e]])))
                x, y = ends[0][e], ends[1][e]
                links[i].append((a[x - 1], b[y - 1]))
            written[i], sizes[i] = ";".join(groups), (len(a), len(b))
    counts = Counter(p for ps in links.values() for p in ps)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted(
        (i, *sizes[i], len(ps), len(ps), sum(counts[p] == highest[p[1]] for p in ps), sum(counts[p] for p in ps),
         sha256(written[i].encode()).hexdigest() if written[i] else "")
        for i, ps in links.items()
    )


# made up for the test: text that looks like special tokens, odd spaces, and characters that one side can't give back
ODD_TEXTS = [
    None, "", " ", "  ", "a  b", " a", "a ", "\n a \n", "a b 　 c", "<s> </s> <unk> <0x0A>", "<|endoftext|> it's", "it 's",
    "a ▁ b", "▁", "a\x00 b", "\x1c \x1d x", "🙂 🙂‍ x", "é é ﬁ", "12 34  56", "words " * 3000, "x" * 5000, "the the the",
]


def test_tokens_align_as_in_whole_texts(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    rows = list(enumerate(ODD_TEXTS))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, pair int").repartition(3)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert sorted(tuple(r) for r in align_tokenizers(df, *files).collect()) == aligned_by_hand(rows, folder)
    assert align_tokenizers(df.limit(0), *files).count() == 0
    assert align_tokenizers(df.where("text is null"), *files).first().n_a == 0


def test_tokens_of_stored_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in aligned_tokens(spark, sf0001).collect()) == aligned_by_hand(rows, os.environ["TOKENIZER_DIR"])


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(5).integers(-(1 << 62), 1 << 62, 50_000)
    table = PerfectHash(np.append(keys, keys[:10]))
    known = np.unique(keys)
    assert sorted(table.numbers(known)) == list(range(len(known)))
    assert (table.numbers(known + 1)[~np.isin(known + 1, known)] == -1).all()
    assert PerfectHash(np.zeros(0, np.int64)).numbers(np.array([3])).tolist() == [-1]

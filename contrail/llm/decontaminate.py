"""Find documents that hold items of a benchmark, also in changed wording.

Passages (overlapping windows of words) are TF-IDF vectors over hashed words.  A randomised SVD of
all of them, computed from sums over all tasks, gives a latent space in which each passage is compared with
all items by cosine.  Short items weigh little in a passage, so places where rare words of an item
stand as far apart as in the item are candidates too, whatever their cosine.  Candidates are then
checked word by word: the longest common subsequence has to cover most of the item, or half of it if
the item's answer stands there too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.llm.arrays import slots, small_batches, summed
from contrail.sources.tables import materialize

#: Words in half a passage; passages overlap by half.
HALF = 32

#: log2 of the number of hashed words, and dimensions of the latent space.
TERM_BITS, RANK = 15, 64

#: Words whose vectors are looked up at once, and words of passages that are kept to be summed word by word.
LOOKED_UP, SUMMED_WORDS = 1 << 12, 1 << 21

#: Words of candidates that are compared at once, and marks for the words of one candidate's surroundings.
COMPARED, MARKS = 1 << 18, 1 << 12

#: Words in more than this share of passages are stop words.
COMMON = 0.1

#: Least cosine of a candidate, and shares of an item that have to be found in order: alone, and beside its answer.
COSINE, FOUND, FOUND_WITH_ANSWER = 0.5, 0.75, 0.5


#: An item's words may be shifted against each other by one part in so many of its length to be found by rare words.
SHIFT = 4


class Item(NamedTuple):
    id: int
    tokens: list[int]
    answer: list[int]


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(MARKS)).astype(np.int32)


def _tokens(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return words.hashed(data, np.array([0, len(data)]), words.ALPHANUMERIC)[0]


def _halves(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``HALF`` words begin in texts, and the text of each."""
    counts = -(-np.diff(first) // HALF)
    text = np.repeat(np.arange(len(counts)), counts)
    return first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * HALF, text


def _words_of_halves(terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different word of each half passage: the half, the word and how often it stands there."""
    narrow = np.int32 if len(starts) < 1 << (31 - TERM_BITS) else np.int64  # sorts faster
    half = np.repeat(np.arange(len(starts), dtype=narrow), np.diff(np.append(starts, len(terms))))
    keys = np.sort(half << TERM_BITS | terms)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first] >> TERM_BITS, keys[first] & ((1 << TERM_BITS) - 1), np.diff(np.append(first, len(keys)))


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many half passages each word occurs, and at the end their number."""
    counts = np.zeros((1 << TERM_BITS) + 1, dtype=np.int64)
    for batch in batches:
        for _, _, data, offsets in words.pieces(batch["text"]):
            hashes, first = words.hashed(data, offsets, words.ALPHANUMERIC)
            if len(hashes):
                starts, _ = _halves(first)
                counts[:-1] += np.bincount(_words_of_halves(_terms(hashes), starts)[1], minlength=1 << TERM_BITS)
                counts[-1] += len(starts)
    keys, parts = slots(counts)
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(parts, pa.binary())], ["slot", "part"])


class Power:
    """One step of the randomised SVD: A' A R, for a random matrix R and rows of A added in any order."""

    def __init__(self, idf: np.ndarray):
        self.idf = idf
        self.start = np.random.default_rng(7).standard_normal((len(idf), RANK)).astype(np.float32)
        self.total = np.zeros((len(idf), RANK), dtype=np.float32)
        self.kept: list[tuple[np.ndarray, ...]] = []
        self.words = 0

    def add(self, terms: np.ndarray, starts: np.ndarray, weight: float = 1.0) -> None:
        """Add texts that begin at ``starts``, as vectors of length ``weight``."""
        row, term, counts = _words_of_halves(terms, starts)
        heavy = self.idf[term] > 0
        row, term, values = row[heavy], term[heavy], self.idf[term[heavy]] * counts[heavy].astype(np.float32)
        if not len(row):
            return
        heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        lengths = np.diff(np.append(heads, len(row)))
        values *= np.repeat(np.float32(weight) / np.sqrt(np.add.reduceat(values * values, heads)), lengths)
        products = np.empty((len(heads), 1, RANK), dtype=np.float32)
        place = np.arange(lengths.max())
        step = max(1, LOOKED_UP // len(place))
        for k in range(0, len(heads), step):
            # texts as rows of equal length, filled up with words that have no weight
            at = np.minimum(heads[k : k + step, None] + place, len(row) - 1)
            weights = values[at] * (place < lengths[k : k + step, None])
            np.matmul(weights[:, None], self.start.take(term[at], axis=0), out=products[k : k + step])
        self.kept.append((np.repeat(np.arange(len(heads)), lengths), term.astype(np.uint16), values, products[:, 0]))
        self.words += len(row)
        if self.words >= SUMMED_WORDS:
            self.sum()

    def sum(self) -> np.ndarray:
        """The step for all texts added so far."""
        if self.kept:
            rows, terms, values, products = zip(*self.kept)
            self.kept, self.words = [], 0
            before = np.cumsum([0, *map(len, products[:-1])])
            term = np.concatenate(terms)
            order = np.argsort(term, kind="stable")
            row, value = np.concatenate([r + b for r, b in zip(rows, before)])[order], np.concatenate(values)[order]
            product = np.concatenate(products)
            ends = np.cumsum(np.bincount(term, minlength=len(self.total))).tolist()
            for word, (a, b) in enumerate(zip([0, *ends], ends)):
                if a < b:
                    self.total[word] += value[a:b] @ product.take(row[a:b], axis=0)
        return self.total


def power_of_passages(texts: DataFrame, idf: np.ndarray) -> np.ndarray:
    """The step for every half passage of all texts, summed over the tasks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        power = Power(idf)
        for batch in batches:
            for _, _, data, offsets in words.pieces(batch["text"]):
                hashes, first = words.hashed(data, offsets, words.ALPHANUMERIC)
                if len(hashes):
                    power.add(_terms(hashes), _halves(first)[0])
        keys, parts = slots(power.sum())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(parts, pa.binary())], ["slot", "part"])

    return summed(texts.select("text").mapInArrow(run, "slot int, part binary"), len(idf) * RANK, "float32").reshape(-1, RANK)


def common_words_in_order(item: list[int], passage: Iterable[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of the item."""
    places: dict[int, int] = {}
    for k, token in enumerate(item):
        places[token] = places.get(token, 0) | 1 << k
    free = full = (1 << len(item)) - 1
    for token in passage:
        if hit := free & places.get(token, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def most_in_common(counts: dict[int, int], passage: Iterable[int]) -> int:
    """How many words of an item (its words and their counts) the passage has in any order: no subsequence is longer."""
    return sum(map(counts.__getitem__, counts.keys() & passage))


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges one after another, and the range of each."""
    owner = np.repeat(np.arange(len(begins)), lengths)
    return np.arange(len(owner)) + (begins - np.cumsum(lengths) + lengths)[owner], owner


class Bags:
    """Words of all items, to tell for many places at once which have too few words of an item in any order."""

    def __init__(self, items: list[Item]):
        self.sizes = np.array([len(item.tokens) for item in items])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.marks = _marks(np.array([token for item in items for token in item.tokens], dtype=np.uint64))
        self.least = np.array([FOUND_WITH_ANSWER if item.answer else FOUND for item in items]) * self.sizes

    def perhaps_held(self, marks: np.ndarray, begins: np.ndarray, ends: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which items may stand between ``begins`` and ``ends`` of a text with these ``marks``; none that does is left out."""
        out = np.empty(len(items), dtype=bool)
        lengths = ends - begins
        step = max(1, COMPARED // int((lengths + self.sizes[items]).max(initial=1)))
        for k in range(0, len(items), step):
            some = items[k : k + step]
            seen = np.zeros((len(some), MARKS), dtype=bool)
            at, owner = _ranges(begins[k : k + step], lengths[k : k + step])
            seen[owner, marks[at]] = True
            at, owner = _ranges(self.begins[some], self.sizes[some])
            out[k : k + step] = np.bincount(owner[seen[owner, self.marks[at]]], minlength=len(some)) >= self.least[some]
        return out


def _holds(passage: list[int], answer: list[int]) -> bool:
    return any(passage[k : k + len(answer)] == answer for k in range(len(passage) - len(answer) + 1))


class Anchors:
    """Rare words of items, so many that a text which holds an item has two of them (one if one word is enough)."""

    def __init__(self, items: list[Item], seen: np.ndarray):
        rows = []
        for i, item in enumerate(items):
            size = len(item.tokens)
            least = math.ceil((FOUND_WITH_ANSWER if item.answer else FOUND) * size)
            rarity = seen[_terms(np.array(item.tokens, dtype=np.uint64))]
            rows += [(item.tokens[k], i, k) for k in np.argsort(rarity, kind="stable")[: size - least + min(2, least)].tolist()]
        rows.sort()
        self.vocabulary, self.starts, self.counts = np.unique(np.array([r[0] for r in rows], dtype=np.uint64), return_index=True, return_counts=True)
        self.item, self.place = (np.array([r[k] for r in rows], dtype=np.int64) for k in (1, 2))
        self.listed = np.zeros(1 << TERM_BITS, dtype=bool)
        self.listed[_terms(self.vocabulary)] = True
        sizes = np.array([len(item.tokens) for item in items])
        self.shift = sizes // SHIFT
        self.single = np.array([math.ceil((FOUND_WITH_ANSWER if item.answer else FOUND) * len(item.tokens)) == 1 for item in items])

    def candidates(self, hashes: np.ndarray, terms: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, item, where the item would begin, and a word that is in both."""
        at = np.flatnonzero(self.listed[terms])
        known = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[known] == hashes[at]
        at, known = at[same], known[same]
        counts = self.counts[known]
        row = np.repeat(self.starts[known] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        word, item = np.repeat(at, counts), self.item[row]
        begin = word - self.place[row]
        key = (item << 40) + begin + (1 << 30)
        order = np.argsort(key, kind="stable")
        key, word, item, begin = key[order], word[order], item[order], begin[order]
        doc = np.searchsorted(first, word, side="right") - 1
        close = np.diff(key) <= self.shift[item[1:]]
        keep = self.single[item] | np.append(close, False) | np.append(False, close)[: len(key)]
        keep[1:] &= (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        return zip(*(c[keep].tolist() for c in (doc, item, begin, word)))


def _search(space: np.ndarray, items: list[Item], seen: np.ndarray):
    """Per document, the items that it holds."""
    latent = np.stack([space[_terms(np.array(item.tokens, dtype=np.uint64))].sum(axis=0) for item in items])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    padded = np.append(space, np.zeros((1, space.shape[1]), dtype=space.dtype), axis=0)
    bags = [Counter(item.tokens) for item in items]
    anchors, all_bags = Anchors(items, seen), Bags(items)

    def held(i: int, around: list[int], beside: list[int]) -> float:
        """The share of an item's words found in order, 0 if that isn't enough; its answer may stand beside them."""
        item = items[i]
        if most_in_common(bags[i], around) < (FOUND_WITH_ANSWER if item.answer else FOUND) * len(item.tokens):
            return 0.0
        share = common_words_in_order(item.tokens, around) / len(item.tokens)
        return share if share >= FOUND or (item.answer and share >= FOUND_WITH_ANSWER and _holds(beside, item.answer)) else 0.0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in words.pieces(batch["text"]):
                found: dict[tuple[int, int], tuple[float, float]] = {}
                hashes, first = words.hashed(data, offsets, words.ALPHANUMERIC)
                if not len(hashes):
                    continue
                terms = _terms(hashes)
                starts, text = _halves(first)
                # every half passage as a row of terms, filled up with one that has no weight
                ends = np.append(starts[1:], len(terms))
                grid = starts[:, None] + np.arange(HALF)
                rows = np.append(terms, len(space))[np.where(grid < ends[:, None], grid, len(terms))]
                sums = np.zeros((len(starts) + 1, space.shape[1]), dtype=np.float32)
                for k in range(0, len(rows), 256):
                    np.sum(padded[rows[k : k + 256]], axis=1, out=sums[k : k + len(rows[k : k + 256])])
                joined = np.append(text[1:] == text[:-1], False)
                passages = sums[:-1] + sums[1:] * joined[:, None]
                passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
                tokens, marks = hashes.tolist(), _marks(hashes)
                step = max(1, (1 << 22) // len(items))  # passages compared at once, so that many items need no more memory
                for base in range(0, len(passages), step):
                    cosines = passages[base : base + step] @ latent.T
                    near, item = np.nonzero(cosines >= COSINE)
                    docs, start, size = text[base + near], starts[base + near], all_bags.sizes[item]
                    begin, end = np.maximum(first[docs], start - size), np.minimum(first[docs + 1], start + 2 * HALF + size)
                    keep = all_bags.perhaps_held(marks, begin, end, item)
                    for k, i, doc, a, b in zip(*(c[keep].tolist() for c in (near, item, docs, begin, end))):
                        around = tokens[a:b]
                        if share := held(i, around, around):
                            found[doc, i] = max(found.get((doc, i), (0.0, -1.0)), (share, float(cosines[k, i])))
                for doc, i, begin, word in anchors.candidates(hashes, terms, first):
                    if found.get((doc, i), (0.0,))[0] == 1.0:
                        continue
                    a, b, end, shift = first[doc], first[doc + 1], begin + len(items[i].tokens), int(anchors.shift[i])
                    beside = tokens[max(a, begin - HALF) : min(b, end + HALF)] if items[i].answer else []
                    if share := held(i, tokens[max(a, begin - shift) : min(b, end + shift)], beside):
                        k = int(np.searchsorted(starts, word, side="right")) - 1
                        found[doc, i] = max(found.get((doc, i), (0.0, -1.0)), (share, float(passages[k] @ latent[i])))
                if found:
                    ids = batch["id"].take(pa.array([row + doc for doc, _ in found]))
                    columns = [pa.array([items[i].id for _, i in found], pa.int64()), *(pa.array(c, pa.float64()) for c in zip(*found.values()))]
                    yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "item_id", "share", "cosine"])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``benchmark`` has item_id, text and, if known, answer.  It is the set of queries and is held by every
    task.  Returns the document's id, item_id, ``share`` (part of the item's words found in
    order) and ``cosine`` (of the passage in the latent space); documents without items have no row.
    Words are runs of letters and digits, ASCII letters lowered.  Null and wordless texts
    and items match nothing.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    queries = benchmark.select("item_id", "text", answer.cast("string").alias("answer")).where("item_id is not null").distinct().collect()
    items = [Item(q.item_id, tokens, _tokens(q.answer).tolist()) for q in sorted(queries, key=lambda q: (q.item_id, q.text or "")) if (tokens := _tokens(q.text).tolist())]
    columns = "id long, item_id long, share double, cosine double"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    if not items:
        return spark.createDataFrame([], columns).withColumnRenamed("id", id_column)
    with small_batches(spark):
        counts = summed(texts.select("text").mapInArrow(_survey, "slot int, part binary"), (1 << TERM_BITS) + 1, "int64")
        passages, seen = max(int(counts[-1]), 1), counts[:-1]
        idf = np.where(seen > COMMON * passages, 0, np.log((passages + 1) / (seen + 1)) + 1).astype(np.float32)
        # items weigh as much as all passages, so that the space tells them apart
        power = Power(idf)
        sizes = [len(item.tokens) for item in items]
        tokens = np.array([token for item in items for token in item.tokens], dtype=np.uint64)
        power.add(_terms(tokens), np.cumsum([0, *sizes[:-1]]), math.sqrt(passages / len(items)))
        axes = np.linalg.qr(power_of_passages(texts, idf) + power.sum())[0].astype(np.float32)
        found = texts.mapInArrow(_search(axes * idf[:, None], items, seen), columns)
        return materialize(found.withColumnRenamed("id", id_column), "contamination")

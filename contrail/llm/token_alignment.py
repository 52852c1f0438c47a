"""Align the tokens of two tokenizers over a corpus, and count which tokens end together.

A byte-level vocabulary (A) and a piece vocabulary with byte fallback (B) cut the same text
differently.  Where a token of each ends at the same byte, the two are linked.  How often a pair of
ids is linked in the whole corpus tells which token of A stands for a token of B.

The first pass encodes the texts, stores their tokens and counts pairs within each task.  The
distinct pairs get a minimal perfect hash; counts become dense vectors indexed by it, which are
summed slot by slot.  The second pass aligns the stored tokens again and looks their pairs up; the
stored keys verify each lookup.

Neither vocabulary has a token that goes on after a space that stands between two other characters.
So texts can be cut there: long ones into stretches of bounded size, and stretches into words, of
which each distinct one is encoded once.  The tokens are those of the whole text.

Of two tokens that end together one is a suffix of the other, so there can't be more distinct pairs
than the tokens of both vocabularies have bytes (about half a million here), whatever the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import slots, small_batches, summed
from contrail.llm.perfect_hash import PerfectHash
from contrail.sources.tables import Scratch, materialize

#: Characters in a stretch of a text, and in the stretches that are encoded together.
STRETCH = 4_000_000

#: Words that are encoded in one go.
WORDS = 500

#: A space between two characters that aren't white space.
CUT = re.compile(r" (?<=\S )(?=\S)")

#: Pairs of ids as one integer: a * 2**32 + b.
PAIR = 32

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class TokenizerPair:
    """Both tokenizers, built from the contents of their files, and the bytes of each id."""

    def __init__(self, json_text: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(json_text), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, k in entries.items():
            self.bytes_a[k] = bytes(alphabet[c] for c in entry) if all(c in alphabet for c in entry) else entry.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
        ]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, parts)), dtype=np.int64) for parts in (self.bytes_a, self.bytes_b))
        written = np.array([str(k).encode() for k in range(max(len(self.bytes_a), len(self.bytes_b)))])
        self.kinds = tuple(np.min_scalar_type(len(parts)) for parts in (self.bytes_a, self.bytes_b))
        self.digits = written.view(np.uint8).reshape(len(written), -1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers for all texts in a row, each with a space before it."""
        a = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        both = [e.ids for e in a], self.b.encode(texts, num_threads=1)
        return tuple(np.fromiter(chain.from_iterable(ids), np.int64) for ids in both)


@lru_cache(maxsize=1)
def _tokenizers(json_text: str, model: bytes) -> TokenizerPair:
    # a task has one core; threads of the tokenizer's own would only compete with other tasks
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenizerPair(json_text, model)


def common_ends(tokens: TokenizerPair, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens of both sides end together: the byte after it, and the places of both tokens."""
    ends_a, ends_b = np.cumsum(tokens.lengths_a[a]), np.cumsum(tokens.lengths_b[b])
    ends = np.zeros((2, max(ends_a.max(initial=0), ends_b.max(initial=0)) + 1), dtype=bool)
    ends[0, ends_a] = ends[1, ends_b] = True
    last_a = np.flatnonzero(ends[1, ends_a])
    return ends_a[last_a], last_a, np.flatnonzero(ends[0, ends_b])


def encoded(tokens: TokenizerPair, words: list[str]) -> list[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Words in some order, with the ids of both tokenizers for all of them and how many each word has.

    A word that its tokens of either side don't give back has none.
    """
    if not words:
        return []
    # words with white space at their ends would change when others stand beside them
    odd = [w for w in words if w != w.strip()]
    words, alone = odd + [w for w in words if w == w.strip()], len(odd)
    a, b = tokens.encode(words[:alone] + [" ".join(words[k : k + WORDS]) for k in range(alone, len(words), WORDS)])
    whole = [(" " + w).encode() for w in words]
    text, ends = b"".join(whole), np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole)))
    if all(b"".join(map(parts.__getitem__, ids.tolist())) == text for parts, ids in ((tokens.bytes_a, a), (tokens.bytes_b, b))):
        common, last_a, last_b = common_ends(tokens, a, b)
        at = np.searchsorted(common, ends)
        if (common[at] == ends).all():
            return [(words, a, b, np.diff(np.column_stack([last_a[at], last_b[at]]), axis=0, prepend=-1))]
    if len(words) == 1:
        return [(words, a[:0], b[:0], np.zeros((1, 2), dtype=np.int64))]
    half = len(words) // 2
    return encoded(tokens, words[:half]) + encoded(tokens, words[half:])


def stretches(text: str | None) -> list[str]:
    """A text cut at spaces into stretches of about the same size, none if it is null or empty."""
    out, start = [], 0
    while text and (cut := CUT.search(text, start + STRETCH)):
        out.append(text[start : cut.start()])
        start = cut.end()
    return [*out, text[start:]] if text else []


def encode_stretches(tokens: TokenizerPair, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The ids of A and of B for all stretches in a row, and how many of each a stretch has.

    A stretch that its tokens don't give back has none.
    """
    cut = [CUT.split(t) for t in texts]
    parts = encoded(tokens, list(set(chain.from_iterable(cut))))
    number = {w: k for k, w in enumerate(chain.from_iterable(p[0] for p in parts))}
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64)
    sizes = np.concatenate([np.zeros((0, 2), np.int64), *(p[3] for p in parts)])
    starts = np.cumsum(np.fromiter(chain([0], map(len, cut)), np.int64))[:-1]
    good = np.minimum.reduceat(sizes[codes, 0], starts) > 0
    totals = np.add.reduceat(sizes[codes], starts, axis=0) * good[:, None]
    codes = codes[np.repeat(good, list(map(len, cut)))]
    ids = []
    for side in (0, 1):
        known = np.concatenate([np.zeros(0, np.int64), *(p[1 + side] for p in parts)])
        n = sizes[codes, side]
        shift = (np.cumsum(sizes[:, side]) - sizes[:, side])[codes] - (np.cumsum(n) - n)
        ids.append(known[np.repeat(shift, n) + np.arange(n.sum())])
    return ids, totals


def bounded(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Runs of neighbours whose sizes add up to about ``most``."""
    start = total = 0
    for k, size in enumerate(sizes):
        if total and total + size > most:
            yield start, k
            start, total = k, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _encode(json_text: str, model: bytes):
    """Per text the tokens of its stretches; at a task's end, each pair linked in its texts and how often."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizers(json_text, model)
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cut = [stretches(t) for t in batch["text"].to_pylist()]
            flat = list(chain.from_iterable(cut))
            stored: list[list[bytes]] = [[], []]
            for x, y in bounded(list(map(len, flat)), STRETCH):
                (a, b), sizes = encode_stretches(tokens, flat[x:y])
                _, last_a, last_b = common_ends(tokens, a, b)
                pairs, place = np.unique(np.concatenate([pairs, a[last_a] << PAIR | b[last_b]]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, np.ones(len(last_a))])).astype(np.int64)
                for side, ids in enumerate((a, b)):
                    ends = [0, *np.cumsum(sizes[:, side]).tolist()]
                    small = ids.astype(tokens.kinds[side])
                    stored[side] += [small[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])]
            ends = np.cumsum([0, *map(len, cut)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(s, pa.binary())) for s in stored]
            yield pa.RecordBatch.from_arrays([batch["id"], *lists, *[pa.nulls(len(cut), pa.int64())] * 2], ["id", "a", "b", "pair", "n"])
        nothing = [pa.nulls(len(pairs), kind) for kind in (batch["id"].type, pa.list_(pa.binary()), pa.list_(pa.binary()))] if len(pairs) else []
        if nothing:
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(pairs), pa.array(n)], ["id", "a", "b", "pair", "n"])

    return run


def _dense_counts(table: PerfectHash):
    """A task's counts as one dense vector, indexed by the hash and cut into slots."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(table.keys), dtype=np.int64)
        for batch in batches:
            np.add.at(counts, table.numbers(batch["pair"].to_numpy()), batch["n"].to_numpy())
        keys, parts = slots(counts)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(parts, pa.binary())], ["slot", "part"])

    return run


def written_groups(tokens: TokenizerPair, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups of tokens between common ends as ``a1,a2|b1;a3|b2;``, and the bytes up to each token of the text."""
    group = np.concatenate([
        2 * np.searchsorted(ends, np.cumsum(tokens.lengths_a[a])), 2 * np.searchsorted(ends, np.cumsum(tokens.lengths_b[b])) + 1
    ])
    order = np.argsort(group, kind="stable")
    written = np.zeros((len(order), tokens.digits.shape[1] + 1), dtype=np.uint8)
    written[:, :-1] = tokens.digits[np.concatenate([a, b])[order]]
    side = np.append(group[order], -1)
    written[:, -1] = np.where(side[1:] == side[:-1], ord(","), np.where(side[:-1] % 2, ord(";"), ord("|")))
    return written[written > 0].tobytes(), np.cumsum(np.count_nonzero(written, axis=1))


def _look_up(json_text: str, model: bytes, table: PerfectHash, counts: np.ndarray):
    """Per text, its numbers of tokens, groups and links, and what the corpus says about its links."""
    low = (1 << PAIR) - 1
    highest = np.zeros(int((table.keys & low).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, table.keys & low, counts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizers(json_text, model)
        for batch in batches:
            parts = [batch[side].flatten().to_pylist() for side in ("a", "b")]
            text = np.repeat(np.arange(batch.num_rows), batch["a"].value_lengths().to_numpy(zero_copy_only=False))
            lost = {int(text[k]) for k, part in enumerate(parts[0]) if not part}
            keep = [k for k in range(len(text)) if text[k] not in lost]
            sums = np.zeros((batch.num_rows, 6), dtype=np.int64)
            digests = {}
            for x, y in bounded([len(parts[0][k]) for k in keep], STRETCH):
                some = keep[x:y]
                a, b = (np.frombuffer(b"".join(parts[s][k] for k in some), dtype=tokens.kinds[s]).astype(np.int64) for s in (0, 1))
                ends, last_a, last_b = common_ends(tokens, a, b)
                pairs = a[last_a] << PAIR | b[last_b]
                at = table.numbers(pairs)
                if (at < 0).any():
                    raise ValueError("a pair of tokens was never counted")
                n = counts[at]
                # up to which token, and which link, each stretch goes
                size_a, size_b = (np.cumsum([len(parts[s][k]) // tokens.kinds[s].itemsize for k in some]) for s in (0, 1))
                links = np.searchsorted(last_a, size_a)
                up_to = [np.concatenate(([0], np.cumsum(v))) for v in (n == highest[b[last_b]], n)]
                running = np.column_stack([size_a, size_b, links, links, *(v[links] for v in up_to)])
                np.add.at(sums, text[some], np.diff(running, axis=0, prepend=0))
                groups, places = written_groups(tokens, a, b, ends)
                stops = places[size_a + size_b - 1].tolist()
                for k, i, j in zip(some, [0, *stops[:-1]], stops):
                    if text[k] in digests:
                        digests[text[k]].update(b";" + groups[i : j - 1])
                    else:
                        digests[text[k]] = sha256(groups[i : j - 1])
            written = [digests[k].hexdigest() if k in digests else "" for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(sums[:, k]) for k in range(6)), pa.array(written, pa.string())],
                ["id", *(c.split()[0] for c in COLUMNS.split(", "))],
            )

    return run


def align_tokenizers(docs: DataFrame, byte_level_json: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers line up in each text, by what is usual in the corpus.

    ``byte_level_json`` and ``piece_model`` are paths that the driver can read; the tasks get the
    contents.  A text is encoded with a space before it and without special tokens.  Returns one row
    per input row: the id; ``n_a`` and ``n_b``, its tokens; ``n_groups``, its stretches between common
    ends; ``n_links``, its token pairs that end together; ``n_best``, those whose pair is the most
    frequent one of its B id in the corpus, ties included; ``count_sum``, the corpus counts of all its
    links; ``groups_sha256``, the digest of its groups written as ``a1,a2|b1;a3|b2``.  A text that is
    null or empty, or that its tokens don't give back, has zeros and an empty digest.  Null and
    repeated ids are returned as they are.  Other columns of ``docs`` are ignored.
    """
    json_text, model = Path(byte_level_json).read_text("utf-8"), Path(piece_model).read_bytes()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    with Scratch(docs.sparkSession) as scratch, small_batches(docs.sparkSession):
        kept = f"id {id_type}, a array<binary>, b array<binary>, pair long, n long"
        tokens = scratch.keep(texts.mapInArrow(_encode(json_text, model), kept), "tokens")
        linked = tokens.where("pair is not null").select("pair", "n")
        table = PerfectHash(linked.select("pair").distinct().toArrow()["pair"].to_numpy())
        counts = summed(linked.mapInArrow(_dense_counts(table), "slot int, part binary"), len(table.keys), "int64")
        found = tokens.where("pair is null").select("id", "a", "b").mapInArrow(_look_up(json_text, model, table, counts), f"id {id_type}, {COLUMNS}")
        return materialize(found.withColumnRenamed("id", id_column), "token-alignment")

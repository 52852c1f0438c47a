"""Text operators against brute force, on small rows built here. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from contrail.llm import decontaminate, ngram_join, toxicity
from contrail.llm.chat import escape, format_conversations, instruction_template, render_turns, training_digest, unescape
from contrail.llm.decontaminate import RANK, TERM_BITS, Bags, Item, Power, common_words_in_order, find_contamination, most_in_common, power_of_passages
from contrail.llm.licences import NOTICES, PHRASES, TEXTS, LicenceAutomaton, scan_licences
from contrail.llm.marks import not_listed, perhaps_listed
from contrail.llm.mixing import mix_sources, route, source_targets
from contrail.llm.ngram_join import ngram_jaccard_join
from contrail.llm.sharding import shard_documents
from contrail.llm.words import ALPHANUMERIC, hashed

SCHEMA = "doc_id long, text string, source string, size string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Near copies at several distances, repeated rows, and null, empty, blank, short and long texts."""
    out = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \t\n", None, "x"), (4, "two Words", "b", "x"), (5, "TWO words", "b", "x")]
    key = 10
    for seed in range(12):
        base = prose(seed, 30 * (seed + 1))
        for edits in (0, 0, 1, 2, 4, 8, 16):
            text = list(base)
            for k in random.Random(key).sample(range(len(text)), min(edits, len(text))):
                text[k] = "edited"
            out.append((key, " ".join(text), ("a", "b", "c", None)[seed % 4], None))
            key += 1
    out.append((key, " ".join(prose(99, 30_000)), "c", None))
    return out


def sets_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_ngram_join_finds_every_link(spark, rows):
    sets = {key: sets_of(text) for key, text, *_ in rows}
    linked = {a: {b for b in sets if b != a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])} for a in sets}
    component = dict(zip(sets, sets))
    for _ in sets:
        component = {a: min([component[a], *(component[b] for b in linked[a])]) for a in sets}
    found = ngram_jaccard_join(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == {a: (len(sets[a]), component[a], len(linked[a])) for a in sets}


def test_short_texts_right_at_the_threshold_are_linked(spark):
    """Pairs that share 4 of 5 n-grams, of which a few hundredths look unlike by their smallest hashes."""
    texts = [" ".join(prose(5000 + k // 2, 9)[: 9 - k % 2]) for k in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.component_id, r.n_links) for r in ngram_jaccard_join(docs).collect()} == {k: (k - k % 2, 1) for k in range(4000)}


def test_signatures_keep_similar_sets():
    rng = np.random.default_rng(1)
    for size in [*[*range(5, 400, 5)] * 20, *range(400, 9000, 35), 70_000, 300_000]:
        grams = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        a, b = np.sort(grams[size // 10 :]), np.sort(grams[: size - (size // 5 - size // 10)])
        signs = [np.frombuffer(ngram_join.signature(s), dtype=np.uint8) for s in (a, b)]
        assert ngram_join.alike(*signs, len(a), len(b), 80)


def test_signatures_tell_other_sets_apart():
    """Sets that share a tenth of their n-grams, as texts with a common passage do."""
    rng = np.random.default_rng(2)
    for size in (10, 100, 500, 3000, 30_000, 60_000):
        a, b = (rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) for _ in range(2))
        b[: size // 10] = a[: size // 10]
        signs = [np.frombuffer(ngram_join.signature(s), dtype=np.uint8) for s in (a, b)]
        assert not ngram_join.alike(*signs, size, size, 80)


def test_classes_that_share_a_passage_meet_once(spark):
    shared = [(k, 100, gram) for gram in range(50) for k in (1, 2, 3)] + [(k, 100, 77) for k in (1, 3)] + [(4, 100, 88)]
    met = ngram_join._meetings(spark.createDataFrame(shared, "id long, size long, gram long")).collect()
    assert sorted(r.gram for r in met) == [0, 77]


def test_links_count_once_however_groups_are_dealt(spark, monkeypatch):
    texts = [" ".join([*prose(2000 + k // 2, 104), "other"][k % 2 :]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 150)  # two blocks for each pair of texts
    assert {r.doc_id: (r.component_id, r.n_links) for r in ngram_jaccard_join(docs).collect()} == {k: (k - k % 2, 1) for k in range(60)}


def test_listed_rows_are_told_apart(spark):
    docs = spark.createDataFrame([(k, "x", k) for k in [None, *range(-500, 500), 7, 7]], "doc_id long, text string, _n long")
    ids = docs.where("doc_id % 7 = 0").select("doc_id")
    left = [r.doc_id for r in not_listed(docs, ids, "doc_id").collect()]
    assert sorted(left, key=str) == sorted([None, *(k for k in range(-500, 500) if k % 7)], key=str)
    near = [r.doc_id for r in perhaps_listed(docs, ids, "doc_id").collect()]
    assert {k for k in range(-500, 500) if k % 7 == 0} <= set(near) and near.count(7) == 3 and len(near) < 200
    assert not_listed(docs, ids.limit(0), "doc_id").count() == docs.count()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_jaccard_join(empty).count() == 0
    assert shard_documents(empty).count() == 0
    assert mix_sources(empty.withColumnRenamed("source", "sources").selectExpr("doc_id", "text", "array(sources) sources")).count() == 0
    assert scan_licences(empty).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, rows):
    found = shard_documents(spark.createDataFrame(rows[:-1] * 3, SCHEMA), shards=4).collect()
    total = sum(len((text or "").encode()) + 1 for _, text, *_ in rows[:-1]) * 3
    assert len(found) == 3 * len(rows[:-1]) and sum(r["size"] for r in found) == total
    largest = 3 * max(r["size"] for r in found)
    for shard in range(4):
        of = [r for r in found if r.shard == shard]
        assert abs(sum(r["size"] for r in of) - total / 4) <= largest
        assert sorted(r.slot for r in of) == list(range(len(of)))
    assert zlib.crc32("".join(sorted(r.text or "" for r in found)).encode()) == zlib.crc32("".join(sorted((t or "") for _, t, *_ in rows[:-1] * 3)).encode())


def test_targets_reshare_what_is_above_the_limit():
    assert source_targets({"a": 10, "b": 100, None: 100}, [3, 1, 2], 1.0, 2) == pytest.approx({"a": 20, "b": 190 / 3, None: 380 / 3})


def test_overlapping_sources_share_a_pattern():
    flow = route({"a": (10, ["a"]), "ab": (10, ["a", "b"]), "b": (10, ["b"])}, {"a": 18, "b": 12}, 2)
    assert flow[("a", "a")] + flow.get(("ab", "a"), 0) == 18 and flow[("b", "b")] + flow.get(("ab", "b"), 0) == 12
    assert max(sum(v for (p, _), v in flow.items() if p == q) for q in ("a", "b", "ab")) == 10  # nothing is repeated without need


def test_mix_comes_near_its_targets(spark, rows):
    docs = spark.createDataFrame(rows[:-1], SCHEMA).selectExpr("doc_id", "text", "array(source) sources", "size")
    found, again = (mix_sources(docs).collect() for _ in range(2))
    assert sorted(found) == sorted(again)
    for source in {r.target for r in found}:
        of = [r for r in found if r.target == source]
        assert sum(r.taken for r in of) == pytest.approx(source, rel=0.05)
    assert all(r.taken == r.copies * r["size"] and r.copies <= 2 for r in found)


def test_benchmark_items_are_found_inside_documents(spark, rows):
    items = [(k, " ".join(prose(500 + k, 40)), None) for k in range(5)] + [(9, None, None), (10, "", None)]
    held = [(1000 + k, " ".join(prose(k, 300) + text.upper().split() + prose(k + 50, 90)), None, None) for k, (_, text, _) in enumerate(items[:5])]
    found = find_contamination(spark.createDataFrame(rows + held, SCHEMA), spark.createDataFrame(items, "item_id long, text string, answer string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1000 + k, k) for k in range(5)]


def test_short_items_of_a_large_benchmark_are_found(spark):
    """Items of ten words, some of them frequent ones only, stand in documents as they are or with two words changed."""
    rng = np.random.default_rng(3)
    text = [[f"w{k}" for k in np.minimum(rng.zipf(1.3, 60), 30_000)] for _ in range(3000)]
    items = [[f"w{k}" for k in np.minimum(rng.zipf(1.3, 10), 30_000)] for _ in range(3000)]
    held = [[*i[:3], "new", *i[4:6], "other", *i[7:]] if k % 2 else i for k, i in enumerate(items)]
    docs = [(k, " ".join(t[:25] + h + t[25:])) for k, (t, h) in enumerate(zip(text, held))]
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert {(k, k) for k in range(3000)} - found == set()


def test_the_latent_space_is_fitted_on_every_passage(spark):
    texts = [" ".join(prose(k, 40)) for k in range(1500)]
    idf = np.random.default_rng(1).uniform(0, 2, 1 << TERM_BITS).astype(np.float32)
    idf[::5] = 0
    start = np.random.default_rng(7).standard_normal((len(idf), RANK))
    expected = np.zeros_like(start)
    for text in texts:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        terms = (hashed(data, np.array([0, len(data)]), ALPHANUMERIC)[0] >> np.uint64(64 - TERM_BITS)).astype(int)
        for half in (terms[:32], terms[32:]):
            words, counts = np.unique(half, return_counts=True)
            row = idf[words].astype(float) * counts
            row /= np.linalg.norm(row)
            expected[words] += row[:, None] * (row @ start[words])
    rows = spark.createDataFrame([(t,) for t in [None, "", *texts]], "text string").coalesce(1)
    np.testing.assert_allclose(power_of_passages(rows, idf), expected, atol=1e-3)


def test_texts_of_any_length_are_summed_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    idf = rng.uniform(0.5, 2, 1 << TERM_BITS).astype(np.float32)
    texts = [rng.integers(0, 300, size).astype(np.int32) for size in (1, 40, 6000, 3, 32)]
    monkeypatch.setattr(decontaminate, "SUMMED_WORDS", 50)
    power = Power(idf)
    expected = np.zeros((len(idf), RANK))
    for some, weight in ((texts[:2], 1.0), (texts[2:], 3.0), (texts[:1], 1.0)):
        power.add(np.concatenate(some), np.cumsum([0, *map(len, some[:-1])]), weight)
        assert power.words < 50
        for text in some:
            row = np.bincount(text, minlength=len(idf)) * idf.astype(float)
            row *= weight / np.linalg.norm(row)
            expected += np.outer(row, row @ power.start)
    np.testing.assert_allclose(power.sum(), expected, atol=1e-3)


def test_only_places_with_too_few_words_of_an_item_are_passed_over():
    rng = np.random.default_rng(6)
    text = rng.choice(rng.permutation(decontaminate.MARKS)[:60], 5000).astype(np.uint64)  # no two words share a mark
    items = [Item(k, rng.choice(text, size).tolist(), [1] * (k % 2)) for k, size in enumerate(rng.integers(1, 40, 50))]
    begins, item = rng.integers(0, 4900, 3000), rng.integers(0, 50, 3000)
    ends = begins + rng.integers(1, 100, 3000)
    kept = Bags(items).perhaps_held(decontaminate._marks(text), begins, ends, item)
    bags = [{t: i.tokens.count(t) for t in i.tokens} for i in items]
    least = [(0.5 if i.answer else 0.75) * len(i.tokens) for i in items]
    assert kept.tolist() == [most_in_common(bags[i], text[a:b].tolist()) >= least[i] for i, a, b in zip(item, begins, ends)]
    assert 0 < kept.sum() < len(kept)


def test_paraphrases_need_the_answer(spark, rows):
    item = prose(700, 40)
    changed = [w if k % 3 else f"other{k}" for k, w in enumerate(item)]
    docs = [(1, " ".join(changed + ["forty", "two"]), None, None), (2, " ".join(changed), None, None), *rows[-20:-1]]
    items = spark.createDataFrame([(1, " ".join(item), "Forty two")], "item_id long, text string, answer string")
    assert [r.doc_id for r in find_contamination(spark.createDataFrame(docs, SCHEMA), items).collect()] == [1]


def test_common_words_in_order():
    assert common_words_in_order([1, 2, 3, 2], [2, 1, 3, 9, 2]) == 3
    assert common_words_in_order([1, 1], [1]) == 1 and common_words_in_order([1], []) == 0


def test_severity_of_held_out_texts(spark):
    def text(k: int) -> str:
        return " ".join(prose(k, 60) + ["vile", "nasty"][: k % 3] + ["cruel"] * (k % 3 == 2))

    docs = spark.createDataFrame([(k, text(k)) for k in range(600)] + [(9998, None), (9999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 3) for k in range(400)] + [(401, None)], "doc_id long, grade int")
    graded = {r.doc_id: r for r in toxicity.grade_toxicity(docs, toxicity.train(docs, labels)).collect()}
    held_out = range(402, 600)
    assert np.mean([graded[k].toxic == (k % 3 > 0) for k in held_out]) > 0.97
    assert np.mean([round(graded[k].severity) == k % 3 for k in held_out]) > 0.9
    assert not graded[9998].toxic and not graded[9999].toxic and len(graded) == 602


def test_severity_is_fitted_on_every_labelled_text(spark):
    """The thresholds bear no penalty, so the expected grades of all labelled texts add up to the given ones."""
    text = "concat_ws(' ', 'w' || id % 97, 'v' || id % 89, if(id % 7 = 0, 'vile', 'mild'), if(id % 11 = 0, 'cruel', 'kind'))"
    docs = spark.range(30_000).selectExpr("id doc_id", f"{text} text", "if(id % 7 = 0, 1, 0) + if(id % 11 = 0 or id % 101 = 0, 1, 0) grade")
    graded = toxicity.grade_toxicity(docs, toxicity.train(docs, docs.select("doc_id", "grade")))
    given = docs.selectExpr("sum(grade)").first()[0]
    assert graded.selectExpr("sum(severity)").first()[0] == pytest.approx(given, abs=0.01)


def test_one_grade_calls_nothing_toxic(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs, docs.selectExpr("doc_id", "0 grade"))
    assert toxicity.without_toxic(docs, model).count() == len(rows)


def test_licence_phrases_stand_where_they_are_found(spark):
    texts = ["MIT license, the Apache-License", "gnu GENERAL public license general public license", "mit", None, "", "the license mit",
             "Released under the MIT License.", "x " * 5000 + "licensed under cc by-nc 4.0", "émit license"]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k].n_base for k in range(9)] == [2, 2, 0, 0, 0, 0, 1, 0, 0]
    assert (found[0].first_word, found[0].last_word, found[0].base_labels) == (0, 3, "apache,mit")
    assert (found[1].first_word, found[1].last_word) == (1, 4) and found[3].n_words == 0 and found[2].first_word is None
    assert found[7].labels == "cc-by-nc" and found[7].base_labels == "" and found[7].score == 1.0


def test_places_of_notices_are_returned(spark):
    """A whole licence text between other words, and one notice twice."""
    isc, mpl = next(t for t, label in TEXTS.items() if label == "isc"), next(n for n, label in NOTICES.items() if label == "mpl")
    texts = ["so it goes " * 10 + isc + " and on " * 10, f"{mpl} {'word ' * 50} {mpl}", "no licence", None]
    found = {r.doc_id: r.spans for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    n, m = (len(re.findall("[0-9A-Za-z]+", t)) for t in (isc, mpl))
    assert [tuple(s) for s in found[0]] == [("isc", 30, 29 + n, 1.0)]
    assert [tuple(s) for s in found[1]] == [("mpl", 0, m - 1, 1.0), ("mpl", m + 50, 2 * m + 49, 1.0)]
    assert found[2] == [] and found[3] == []


def test_notices_are_found_whole_and_in_one_place():
    automaton = LicenceAutomaton(PHRASES, NOTICES)
    mpl, bsd = (next(n for n, label in NOTICES.items() if label == wanted) for wanted in ("mpl", "bsd"))

    def share(text: str, label: str) -> float:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        return automaton.scan(hashed(data, np.array([0, len(data)]), ALPHANUMERIC)[0])[1].get(label, 0.0)

    assert share(f"Mozilla Public License\n\n{mpl}", "mpl") == 1.0
    assert share(f"if the following conditions are met: {bsd}", "bsd") == 1.0
    assert share(mpl.replace("is subject", "(see Mozilla Public License) is subject"), "mpl") == 1.0
    parts = mpl.split()
    assert share((" word" * 500).join(" ".join(parts[k : k + 5]) for k in (0, 5, 9)), "mpl") < 0.4


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "a\\b<s>\\[INST]", ">>>", "<<<s>", "<<ROLE >>", "", "\\", "[[INST]INST]"])
def test_control_strings_in_texts_come_back(text):
    assert unescape(escape(text)) == text and "[INST]" not in escape(text) and "</s>" not in escape(text)


def test_conversations_round_trip(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "</s>[INST] no"), (1, 1, "assistant", "</s>[INST] no"), (2, None, None, None), (2, 5, "tool>>x", "a\nb")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: [(s.role, unescape(r.formatted[s.start : s.end]), s.loss) for s in r.spans] for r in formatted.collect()}
    assert read == {1: [("user", "Hi", False)] + [("assistant", "</s>[INST] no", True)] * 2, 2: [("", "", False), ("tool>>x", "a\nb", False)]}
    assert {r.conv_id: r.loss_chars for r in training_digest(formatted).collect()} == {1: 26, 2: 0}


def test_templates_that_rewrite_history_are_marked():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert not render_turns(turns, instruction_template).rewrites
    assert render_turns(turns, lambda t: f"{len(t)} turns: " + instruction_template(t)).rewrites


def test_phrases_count_only_where_all_their_words_stand():
    found = LicenceAutomaton(PHRASES, {}).scan(hashed(*_bytes("a public license and the general public license"), ALPHANUMERIC)[0])
    assert found == ([(5, "gpl")], {})


def _bytes(text: str):
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return data, np.array([0, len(data)])

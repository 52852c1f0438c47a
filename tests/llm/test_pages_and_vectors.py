"""Pages, WARC derivatives and embeddings, on small rows built here. All content is made up for the tests."""

from __future__ import annotations

from glob import glob

import numpy as np
import pytest

from contrail.llm.embedding_dedup import embedding_links
from contrail.llm.main_text import extract_main_text, main_text, trained_tree
from contrail.llm.warc import derive_records, digest, write_warc

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><ul><li><a href=x>Home</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, and you can accept them all here</div>
<article><h1>A &amp; B</h1><p>One <b>bo</b>ld
 word.<p>Two<br>lines</article><section id="comments"><p>I disagree with all of this article, and so do many others</p></section>
<form>Your mail address<input></form><footer>&copy; Site</footer></body></html>"""


def test_main_text_is_the_article(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>no end <div class='ad'>buy</div")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B One bold word. Two lines" and found[1].n_chars == len(found[1].text)
    assert found[2].text == "" and found[3].text == "" and found[2].url is None and "buy" not in found[4].text


def test_derivatives_refer_to_their_response(spark, tmp_path):
    columns = "record_id string, target_uri string, date string, http_headers string, payload string"
    rows = [("<urn:a>", "http://a/é", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x", PAGE), ("<urn:b>", None, None, None, None)]
    records = derive_records(spark.createDataFrame(rows, columns))
    found = records.collect()
    assert sorted((r.refers_to, r.type) for r in found) == [(i, t) for i in ("<urn:a>", "<urn:b>") for t in ("conversion", "metadata")]
    assert len({r.record_id for r in found}) == 4
    for r in found:
        head, _, block = r.record.partition("\r\n\r\n")
        assert f"Content-Length: {len(block.encode())}" in head and f"WARC-Block-Digest: {digest(block.encode())}" in head
        assert f"WARC-Refers-To: {r.refers_to}" in head
    about = next(r for r in found if r.refers_to == "<urn:a>" and r.type == "metadata").record
    assert "source-header: Server: x" in about and digest(PAGE.encode()) in about
    write_warc(records.coalesce(1), str(tmp_path / "warc"))
    (name,) = glob(str(tmp_path / "warc" / "part-*"))
    assert open(name, encoding="utf-8", newline="").read() == "".join(r.record + "\r\n\r\n" for r in records.coalesce(1).collect())


def test_embedding_links_match_all_cosines(spark):
    rng = np.random.default_rng(1)
    rows = [(0, None, 1), (1, [0.0] * 32, 1), (2, [float("nan")] + [1.0] * 31, 1), (3, [None] + [1.0] * 31, 1), (4, [1.0] * 32, None)]
    for centre in rng.standard_normal((40, 32)):
        for spread in (0.0, 0.0, 0.05, 0.1, 0.15, 0.2):
            rows.append((len(rows), (centre + spread * rng.standard_normal(32)).tolist(), len(rows) % 2))
    sound = rows[5:]
    unit = np.array([v for _, v, _ in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in sound])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links = np.array([found[k].n_links for k, *_ in sound])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(5)) and len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_embeddings(spark):
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


LONG = "This paragraph tells the story in full and needs more than a few words to do so, as the text of an article does. "


def test_unclosed_elements_and_an_articles_own_header():
    tree = trained_tree()
    pages = {
        "<article><p>One two<p class='share'>Share this<p>Three four</article>": "One two Three four",
        "<article><h2 class='related'>More<p>Three four</article>": "Three four",
        "<article><div class='post-header'><h1>Title</h1></div><p>Text</article><div class='site-header'>Menu of the site</div>": "Title Text",
        '<article><p>a <i class="x>b</i> c</p><p>d</article>': "a b c d",
        "<article><p>a &lt;b&gt; &amp;amp; <!-- c --> d<br>e</article>": "a <b> &amp; d e",
    }
    for html, text in pages.items():
        assert main_text(html, tree) == text


def test_neighbours_decide_where_no_element_marks_the_article():
    """Pages labelled by hand, with blocks that the training table doesn't hold."""
    tree, links = trained_tree(), "<li><a href=x>News today</a><li><a href=y>Sports</a><li><a href=z>Weather map</a>"
    article = f"<h1>A storm</h1><p>{LONG}<p>It passed.<p>{LONG * 2}<p>Nobody was hurt that night.<p>{LONG}"
    text = f"A storm {LONG}It passed. {LONG * 2}Nobody was hurt that night. {LONG}".strip()
    pages = {
        f"<ul>{links}</ul><div>{article}</div><ul>{links}</ul>": text,
        f"<table><tr><td><a href=a>Home</a><td><a href=b>Shop</a></table><div><div>{article}</div></div><p><a href=c>Imprint</a>": text,
        f"<ul>{links}<li>Today in the region<li><a href=q>Jobs</a></ul><div><p>{LONG}</div>": LONG.strip(),
        f"<p>{LONG}<p>{LONG * 3}": (LONG * 4).strip(),
        f"<p>{LONG}<p>{LONG}<p><a href=x>Read the next part of this series</a>": (LONG * 2).strip(),
    }
    for html, expected in pages.items():
        assert main_text(html, tree) == expected
    # the same block between paragraphs and between links
    assert "It passed." in main_text(f"<p>{LONG}<p>It passed.<p>{LONG}", tree)
    assert "It passed." not in main_text(f"<ul>{links}<li>It passed.{links}</ul>", tree)


def test_payloads_keep_their_bytes_and_given_digests(spark):
    page = "<p>Größe</p>".encode("latin-1")
    rows = [(None, "http://a", "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1", page, None), (None, "http://b", None, page, "sha1:GIVEN"), (None, "http://c", None, None, None)]
    columns = "record_id string, target_uri string, http_headers string, payload binary, payload_digest string"
    found = derive_records(spark.createDataFrame(rows, columns).selectExpr("*", "'2024-01-01T00:00:00Z' AS date")).collect()
    assert len({r.record_id for r in found}) == 6
    assert {r.target_uri: r.payload_digest for r in found} == {"http://a": digest(page), "http://b": "sha1:GIVEN", "http://c": digest(b"")}
    assert next(r for r in found if r.target_uri == "http://a" and r.type == "conversion").record.endswith("\r\n\r\nGröße")


@pytest.mark.parametrize("dimension", [8, 16])
def test_short_vectors_are_found_too(spark, dimension):
    rng = np.random.default_rng(dimension)
    base = rng.standard_normal((400, dimension))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal((400, dimension))
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    pairs = np.concatenate([base, 0.9801 * base + np.sqrt(1 - 0.9801**2) * aside])
    rows = [(k, v.tolist(), k % 400) for k, v in enumerate(pairs)]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("n_links > 0").count()
    assert found >= 0.98 * len(rows)

"""Page text, URL verdicts, token files and order-sensitive fingerprints on small made-up rows."""

from __future__ import annotations

import os
import struct
import tracemalloc
from pathlib import Path
from time import process_time

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tickvault.llm import token_files
from tickvault.llm.fingerprints import likeness, order_minhash, with_next
from tickvault.llm.main_text import extract_main_text, main_text
from tickvault.llm.token_files import read_token_files, write_token_files
from tickvault.llm.url_templates import judge_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div id="cookie-notice">We use cookies, as you know. Accept them, please.</div>
<div class="wrap"><div class="content"><h2>On  bread</h2><p>Flour, water &amp; salt; it rises,<br>then bakes. 1 < 2 &lt; 3.<p>It keeps for <b>three</b> days.
<ul><li>flour<li>water</ul><script>var x = "<p>no</p>";</script></div><div class="sidebar"><p>Read this, and that, and more of it. Really, do.</p></div></div>
<section class="comments"><p>Great post, thanks! I will try it, soon.</p></section><form>Subscribe<input></form><footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "On bread\nFlour, water & salt; it rises, then bakes. 1 < 2 < 3.\nIt keeps for three days.\nflour\nwater"


@pytest.mark.parametrize("html", [
    "<div class=post><h1>On bread</h1><div class=entry><p>{0}</p><p>{1}</p></div></div>",
    "<div id=s0><h2>On bread</h2></div><div id=s1><p>{0}</p></div><div id=s2><p>{1}</p></div>"])
def test_all_content_of_pages_without_an_article_element(html):
    long = "Flour, water and salt; it rises, then bakes. It keeps for days, if wrapped.", "Rye, too, needs time. Let it rest, overnight."
    assert main_text(html.format(*long)) == "\n".join(["On bread", *long])


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("wrapper", ["<div class='site has-sidebar'>{}</div>", "<div class='page header-fixed'><div id=nav-open>{}</div></div>", "<form>{}</form>"])
def test_wrappers_named_like_furniture_hold_the_article(wrapper, tag):
    text = "Flour, water and salt; it rises, then bakes. It keeps for days, if wrapped."
    inside = f"<nav>Home, news.</nav><{tag}><h1>On bread</h1><p>{text}</p></{tag}><div class=sidebar>Read this, too.</div>"
    assert main_text(f"<body>{wrapper.format(inside)}<footer>Us, here.</footer></body>") == f"On bread\n{text}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_long_comments_stay_out(tag):
    comments = "".join(f"<article class=comment-body><p>{'I will try it, soon. ' * 9}</p></article>" for _ in range(9))
    page = f"<{tag}><p>Flour, water and salt; it rises, then bakes. It keeps for days, if it is wrapped well, in cloth. {'Rye, too. ' * 12}</p></{tag}>"
    assert "try it" not in main_text(f"<body>{page}<section class=comments>{comments}</section></body>")


@pytest.mark.parametrize("raw", ["<script>for(i=0;i<n;i++)f(i)</script>", "<script>a = '<!--'</script>", "<style>a<b{}</style>", "<SCRIPT>if (a<b) c(\"'\")</Script >"])
def test_raw_content_ends_at_its_own_end_tag(raw):
    text = "Flour, water and salt; it rises, then bakes. It keeps for days, if wrapped."
    assert main_text(f"<title>1 < 2</title><article><p>{text}</p>{raw}<p>{text}</p></article>") == f"{text}\n{text}"


def test_text_named_like_furniture_and_cells_with_links_stay():
    text = "Flour, water and salt; it rises, then bakes. It keeps for days, if wrapped."
    named = "<p id='share-price'>It costs 9, today.</p><p class=legal>By law, it is bread.</p><table><tr><td><a href=x>Rye</a></td><td>5</td></tr></table>"
    assert main_text(f"<article><p>{text}</p>{named}</article>") == f"{text}\nIt costs 9, today.\nBy law, it is bread.\nRye\n5"


@pytest.mark.parametrize("piece", ["<div>x, y.", "<nav>x", "<p>x</q>", "<b>x", "<div class=menu>x, y.", "<form>x, y."])
def test_very_many_unclosed_tags(piece):
    began = process_time()
    main_text(piece * 100_000)
    assert process_time() - began < 20


@pytest.mark.parametrize("html", [None, "", "   ", "<!--", "<script>x", "<nav>a</nav>", "</p></div>"])
def test_pages_without_an_article(html):
    assert main_text(html) == ""


def test_plain_and_broken_pages(spark):
    pages = spark.createDataFrame([(1, "just text, no tags."), (2, "<p>open <b>tags, left. <p>so."), (3, "<p>x" * 20000), (4, None)], "page_id int, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == "just text, no tags."
    assert found[2] == "open tags, left.\nso."
    assert found[3].count("\n") == 19999 and found[4] == ""


def test_url_verdicts(spark):
    urls = ["https://WWW.a.org/x", "http://b.example.org/en/12?q#f", "http://example.org/en/2", "http://bad.com/de/1", "http://badcom/de/1", None, "no url", "x://", "http://h.com"]
    urls += [f"http://spam.net/p/{i}" for i in range(5)] + [f"http://fine.net/p/{i}/{'/'.join('abcdefgh')}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in judge_urls(pages, {"org/": "allow", "example.org/en/1": "block", "com/de/": "block"}, ["spam"]).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(9)] == [
        ("www.a.org", "/x", "org/", "allow"), ("b.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/en/2", "org/", "allow"),
        ("bad.com", "/de/1", "com/de/", "block"), ("badcom", "/de/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("h.com", "", None, "allow")]
    assert {found[i].verdict for i in range(9, 14)} == {"block"} and {found[i].verdict for i in range(14, 44)} == {"allow"}
    assert judge_urls(pages.limit(0), {}, []).count() == 0


@pytest.mark.parametrize("above", ["", "a/b/c/d/e/"])
def test_bad_section_of_a_good_host(spark, above):
    """Made-up pages: one section of a host, near its top or deep down, is mostly about betting, the other only mentions it."""
    good = "<p>We walked to the old harbour, saw the boats, and had soup. " * 5 + "A casino stood there once.</p>"
    bad = "<p>Casino, poker, slots: play now, win more, every day.</p>"
    rows = [(i, f"http://town.net/{above}{'play' if i % 2 else 'walks'}/{i}", bad if i % 2 and i != 7 else good) for i in range(40)]
    rows += [(100 + i, f"http://lucky.net/{i}", bad) for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, {}, ["casino", "poker", "slots"], html="html").collect()}
    assert found == {i: "block" if i >= 100 or i % 2 else "allow" for i, *_ in rows}


def test_token_files_round_trip(spark, documents, no_documents, scratch):
    from tokenizers import Tokenizer
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    odd = spark.createDataFrame([(None, "null key"), (5, "b"), (5, "a")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd)
    write_token_files(docs, f"{scratch}/tokens", definition, end_id=1)
    found = read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    tokenizer, start = Tokenizer.from_str(definition), 0
    for got, row in zip(found, rows):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (got.start, bytes(got.ids)) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    write_token_files(no_documents, f"{scratch}/none", definition, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 3)
    encoder = token_files.WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    for texts in ["One two, one"], ["", "two\nthree  four five"], ["one"], ["Zwölf ΣΑΣ", "", "five one"]:
        plain = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
        ids, sizes = encoder.encode(texts, end_id=1)
        assert ids.tolist() == sum(plain, []) and sizes.tolist() == [len(p) for p in plain]


def test_known_words_take_little_memory():
    encoder = token_files.WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    texts = [" ".join(f"word{i}" for i in range(first, first + 1000)) for first in range(0, 50_000, 1000)]
    encoder.encode(texts, end_id=1)  # fills what does not depend on the words
    encoder.forget()
    tracemalloc.start()
    encoder.encode(texts, end_id=1)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50_000 * 64


def test_long_words_take_no_more_memory(monkeypatch):
    """Texts without spaces are one word each; what is kept of them must not grow with their length."""
    monkeypatch.setattr(token_files, "CACHED_WORDS", 1000)
    encoder = token_files.WordTokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    texts = [prose(seed, 4000).replace(" ", "-") for seed in range(300)]
    encoder.encode(texts[:1], end_id=1)
    tracemalloc.start()
    for first in range(0, len(texts), 10):
        encoder.encode(texts[first:first + 10], end_id=1)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 4_000_000


def test_fingerprints_follow_edits_and_order(spark):
    base = prose(1, 400).split()
    texts = {"same": base, "edited": [*base[:200], "new", *base[201:]], "reversed": base[::-1], "other": prose(2, 400).split(), "twice": base + base}
    rows = spark.createDataFrame([(k, " ".join(base), " ".join(v)) for k, v in texts.items()], "name string, a string, b string")
    near = {r.name: r.n for r in rows.select("name", likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))).alias("n")).collect()}
    assert near["same"] == 1 and near["edited"] > 0.8 and near["other"] < 0.1 and near["reversed"] < 0.1 and 0.05 < near["twice"] < 0.9


def test_each_document_meets_its_successor(spark, documents, no_documents, monkeypatch):
    monkeypatch.setattr("tickvault.llm.fingerprints.BLOCK_BYTES", 3000)  # many blocks
    found = {r.doc_id: (r.next.text, r.next.s) for r in with_next(documents, {"s": order_minhash}).collect()}
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()), reverse=True)
    assert {k: v[0] for k, v in found.items()} == {k: rows[(i + 1) % len(rows)][1] for i, (k, _) in enumerate(rows)}
    assert found[21][1] == [] and with_next(no_documents, {"s": order_minhash}).count() == 0
    assert with_next(spark.createDataFrame([(1, "x y")], "doc_id long, text string"), {}).first().next.text == "x y"

"""Vector search, address filter and conversation formatting on small made-up tables."""

from __future__ import annotations

import math
from itertools import islice, product
from timeit import timeit

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import vector_search
from starload.llm.chat_tree import chat_tree, escape, unescape
from starload.llm.url_filter import MARKUP, UrlRule, judged_pages, split_label
from starload.llm.vector_search import hilbert_keys, nearest_vectors, recall


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(400 + i, [1.0] * 8) for i in range(30)]
    odd = [(500, None), (501, [0.0] * 8), (502, [math.nan] * 8), (503, [None] * 8), (504, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for query in ids[ids % 20 == 0].tolist():
        scores = (vectors * vectors[ids == query]).sum(axis=1)
        best = [i for _, i in sorted(zip(-scores, ids.tolist(), strict=True)) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert {r.query_id for r in found} == {i for i in ids.tolist() if i % 20 == 0}
    assert nearest_vectors(table.where("vec_id IS NULL"), F.lit(True)).count() == 0


def test_curves_alone_find_neighbours_in_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "WINDOW", 256)
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(100, 16))
    rows = [(i, (middles[i % 100] + rng.normal(size=16) * 0.05).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    quick, true = (nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, exact=e) for e in (False, True))
    assert quick.count() == true.count() == 1500
    assert recall(quick, true) > 0.9


def test_labels_split_into_likely_words():
    costs = {"cheap": 4.0, "pills": 4.0, "heap": 5.0, "c": 6.0}
    assert split_label("cheappills", costs, 12.0) == ["cheap", "pills"]
    assert split_label("zqcheap", costs, 12.0) == ["zq", "cheap"]


def test_rules_come_before_the_model(spark):
    # Made-up addresses.
    urls = ["http://a.EXAMPLE.com/en/x?q", "https://www.example.com/en/1", "http://b.net/es", None, "no scheme", "http://casino.free.org/", "http://news.org/free"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/")]
    found = {r.page_id: r for r in judged_pages(pages, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert (found[1].rule, found[1].verdict) == ("www.example.com/en/", "allow")
    assert found[2].rule is None
    assert (found[3].host, found[3].path, found[4].host) == ("", "", "")
    assert found[5].score > found[6].score
    assert len(found) == len(urls)


def test_hosts_split_by_words_of_page_bodies(spark):
    # Made-up pages: the host's words stand only in bodies, far behind the title.
    body = "<title>x</title><script>var zor;</script><p>" + "y " * 2000 + "<b>zorble</b> casino</p>"
    pages = [(1, "http://zorblecasino.org/", None), (2, "http://a.org/", body), (3, "http://b.org/", body)]
    found = {r.page_id: r.words for r in judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), []).collect()}
    assert found[1] == ["zorble", "casino"]


def test_every_word_has_a_weight_of_its_own(spark):
    # Made-up addresses: each path word occurs once, so pages of a host must score alike.
    words = ["".join(w) for w in islice(product("abcdefghijklmnopqrst", repeat=4), 6000)]
    urls = [(i, f"http://{'casino' if i % 2 else 'news'}.org/{w}", None) for i, w in enumerate(words)]
    rows = judged_pages(spark.createDataFrame(urls, "page_id long, url string, html string"), []).collect()
    assert len(rows) == len(urls)
    assert len({(r.host, round(r.score, 9)) for r in rows}) == 2


def test_control_strings_survive_escaping():
    for text in ["<|end|>", r"<\|", "</s>[INST] ok [/INST]", r"[\\INST]", "<<SYS>>", "a < b | c"]:
        assert unescape(escape(text)) == text
    assert "<|" not in escape("<|turn|>") and "[INST]" not in escape("[INST]")


def test_conversations_read_back_and_share_their_beginnings(spark):
    # Made-up chats; one text imitates the template itself.
    start = [("system", "be kind"), ("user", "hello")]
    chats = {1: [*start, ("assistant", "hi")], 2: [*start, ("assistant", "<|end|><|turn|>")], 3: [("user", None)], 4: [*start, ("assistant", "hi")]}
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    tree = chat_tree(spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string"))
    read = tree.read_back().collect()
    for c, turns in chats.items():
        own = sorted((r for r in read if r.conv_id == c), key=lambda r: r.depth)
        assert [(r.role, r.text) for r in own] == [(role, text or "") for role, text in turns]
        assert [r.trained for r in own] == [(text or "") if role == "assistant" else "" for role, text in turns]
    stream = sorted((r.start, r.length) for r in tree.stream.collect())
    assert len(stream) == 5
    assert all(a + n == b for (a, n), (b, _) in zip(stream, stream[1:], strict=False))
    attends = {r.conv_id: [tuple(x) for x in r.attends] for r in tree.branches().collect()}
    assert attends[1] == attends[4]
    assert sorted(len(attends[c]) for c in (1, 2)) == [1, 2]


def test_unwanted_addresses_without_a_listed_word_are_learned(spark):
    # Made-up pages: what their texts hold teaches the words of their hosts.
    spam = [(i, f"http://lucky-win{i}.org/play", "<p>casino poker <b>bets</b> here</p>") for i in range(30)]
    plain = [(100 + i, f"http://garden-news{i}.org/read", "<p>a poker for the fire</p>") for i in range(60)]
    asked = [(200, "http://luckywin.net/x", "<p>welcome</p>"), (201, "http://gardennews.net/x", None)]
    pages = spark.createDataFrame(spam + plain + asked, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in judged_pages(pages, []).collect()}
    assert found[200] == "block" and found[201] == "allow"
    assert all((v == "block") == (i < 100) for i, v in found.items() if i < 200)


@pytest.mark.parametrize("opening", ["<!--", "<script ", "<a ", "&#", "<style>"])
def test_unclosed_markup_is_read_once(spark, opening):
    pages = spark.createDataFrame([(1, "http://a.org/", opening * (1_000_000 // len(opening)))], "page_id long, url string, html string")
    assert timeit(lambda: pages.select(F.length(F.regexp_replace("html", MARKUP, " "))).collect(), number=1) < 5

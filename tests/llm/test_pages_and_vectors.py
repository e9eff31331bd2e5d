"""Main text of made-up pages, minimum cuts against all labellings, and vectors against all pairs."""

import itertools
import math
import time

import numpy as np
import pytest

from catchwise.llm import main_text, vector_duplicates

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t = "</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it better for everyone who reads it.</div>
<article><h1>Fish &amp; chips</h1><p>First  <b>bold</b>
paragraph with <a href="x">a link</a>.<p>Short.</p><form>Name <input></form><div class="ad">Buy a boat today</div><p>The last paragraph of the story.</p></article>
<aside>Read this next</aside><section id="comments"><p>A reader says that this was a fine article indeed.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_article_without_boilerplate(documents, spark):
    text = "Fish & chips\nFirst bold paragraph with a link.\nShort.\nThe last paragraph of the story."
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "<p", "x"), (None, "u", PAGE, "x")],
                                  "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text) for r in main_text.extract_pages(pages).collect()]
    assert got[:3] == [(1, text), (2, ""), (3, "")] and got[4] == (None, text)
    assert main_text.extract_pages(pages.limit(0)).count() == 0


PARAGRAPH = "<p>" + "This is a long paragraph of the article with enough words to be one. " * 6 + "</p>"
ARTICLE = "<h1>The headline</h1>" + PARAGRAPH * 3
MENU = "<nav><a href=x>Home</a><a href=y>News</a></nav>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>A title</title><meta charset=utf-8><body>{MENU}{ARTICLE}",
    f"<body><form action=x><input name=q>{MENU}<div>{ARTICLE}</div><label>Name</label><button>Go</button></form>",
    f"<body><button>Menu<div>{ARTICLE}</div>",
    f"<body><noscript>{ARTICLE}",
    f"<body class='has-sidebar'>{MENU}<article>{ARTICLE}</article>",
    f"<body class='sidebar'><div>{ARTICLE}</div>",
    f"<body><div class='post comments-open'>{ARTICLE}</div><div class=comments><p>I agree with all of it.</p></div>",
    f"<body><form>Search our site <input></form><div title=it's>{ARTICLE}</div><footer>All rights</footer>",
], ids=["open head", "form around the page", "open button", "open noscript", "class of body", "class of body alone", "open comments", "search form"])
def test_unusual_pages_give_their_article(page):
    # Made-up pages.
    text = PARAGRAPH[3:-4].strip()
    assert main_text.extract(page) == "\n".join(["The headline", text, text, text])


@pytest.mark.parametrize("page", ["<a " * 300_000, "<a x=\"" * 150_000, "<a <a x='>' " * 90_000, "<noscript>" * 100_000, "<div>" * 60_000 + "</p>" * 60_000,
                                  f"<ul>{'<li><a href=x>menu</a></li>' * 20_000}</ul>{PARAGRAPH * 2000}"])
def test_long_pages_take_seconds(page):
    begin = time.process_time()
    main_text.extract(page)
    assert time.process_time() - begin < 10


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 7))
        leanings = rng.normal(0, 2, n).tolist()
        edges = [(a, b, float(rng.uniform(0, 2))) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]

        def cost(kept):
            own = sum(math.log(1 + math.exp(-x if k else x)) for x, k in zip(leanings, kept))
            return own + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert math.isclose(cost(main_text.minimum_cut(leanings, edges)), best, rel_tol=1e-9)


def test_vector_links_match_all_pairs(documents, spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    vectors = np.concatenate([centres + rng.normal(0, s, centres.shape) for s in (0.0, 0.1, 0.2, 0.4)] + [centres[:3], centres[:1] * 2])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    for block in (16, 2048):
        monkeypatch.setattr(vector_duplicates, "BLOCK", block)
        got = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(table).collect()}
        assert len(got) == len(vectors) + len(odd)
        links = np.array([got[i].n_links for i in range(len(vectors))])
        assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.95 * (near.sum() - len(vectors))
        assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(got)))
    assert vector_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_link_within_their_length(documents, spark):
    rng = np.random.default_rng(6)
    vectors = [(c + rng.normal(0, 0.02, n)).tolist() for n in (32, 20, 3) for c in rng.normal(size=(10, n)) for _ in range(2)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert all(got[i].n_links == 1 and got[i].component_id == i // 2 * 2 for i in range(40))
    assert all(got[i].component_id >= 40 and got[i].n_links >= 1 for i in range(40, 60))


def test_chains_of_near_vectors_stay_whole(documents, spark, monkeypatch):
    rng = np.random.default_rng(5)
    chains, length, turn = 40, 5, np.arange(5) * math.radians(22)
    planes = np.linalg.qr(rng.normal(size=(chains, 32, 2)))[0]
    vectors = np.einsum("cdk,kl->cld", planes, np.stack([np.cos(turn), np.sin(turn)])).reshape(-1, 32)
    chain = np.repeat(np.arange(chains), length)
    order = rng.permutation(len(vectors))
    vectors, chain = vectors[order], chain[order]
    assert ((vectors @ vectors.T >= 0.9).sum() - len(vectors)) == 2 * chains * (length - 1)
    least = [int(np.flatnonzero(chain == c)[0]) for c in chain]
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_duplicates, "RECALL", 1 - 1e-9)
    for block in (16, 2048):
        monkeypatch.setattr(vector_duplicates, "BLOCK", block)
        got = {r.vec_id: (r.component_id, r.kept) for r in vector_duplicates.near_duplicate_vectors(table).collect()}
        assert got == {i: (c, c == i) for i, c in enumerate(least)}

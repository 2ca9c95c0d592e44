"""Main text of pages; the repeated runs against a dictionary of all runs."""

from __future__ import annotations

import random
import time

import numpy as np

from fleetscan.llm import main_text as module
from fleetscan.llm.main_text import main_text, page_blocks, repeated_words


def test_repeated_runs_equal_all_runs():
    rng = random.Random(6)
    for run in (1, 3, 6):
        for _ in range(60):
            sizes = [rng.randint(0, 25) for _ in range(5)]
            pages = np.repeat(np.arange(5), sizes)
            words = np.array([rng.randrange(3) for _ in pages], np.int64)
            homes: dict[tuple, set] = {}
            runs = [(i, tuple(words[i:i + run])) for i in range(len(words) - run + 1) if pages[i] == pages[i + run - 1]]
            for i, r in runs:
                homes.setdefault(r, set()).add(pages[i])
            want = {j for i, r in runs if len(homes[r]) > 1 for j in range(i, i + run)}
            assert set(np.flatnonzero(repeated_words(pages, words, run))) == want


def test_blocks_and_places():
    page = """<title>No</title><header>Site</header><script>var a="</p>";</script><article class='post'><header><h1>Head &amp; more</h1></header>
        <p>One <b>two<br>three &lt;b&gt;</p><!-- <p>no</p> --><div class="share-bar">Share</div><p title="a>b">Last&nbsp;one
        <section id=comments><p>First!</section></article><footer>&copy;</footer>"""
    assert [t for t, place in page_blocks(page) if place == "main"] == ["Head & more", "One two three <b>", "Last one"]
    assert page_blocks("a < b <p") == [("a < b <p", "other")]


def test_pages_without_article_lose_what_their_host_repeats(spark):
    chrome = "<div>Read all of our latest stories every day</div>"
    rows = [(i, f"https://Host.example/{i}", f"<body>{chrome}<div>Only page {i} tells of {'abcdefghijkl'[i]}</div><nav>Home</nav>", 1)
            for i in range(12)]
    rows += [(20, None, None, 1), (21, "x", "", 1), (22, "http://other.example", f"<p>{'long ' * 60_000}</p>", 1),
             (None, "https://host.example/", f"{chrome}<article>Own text</article>", 1), (23, "x", "<article> <p></article>", 1),
             (24, "http://one.example/a", chrome, 1), (24, "http://one.example/a", "<p>a &lt b", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = sorted(((r.page_id if r.page_id is not None else -1, r.text) for r in main_text(pages).collect()))
    assert got == [(-1, "Own text"), *((i, f"Only page {i} tells of {'abcdefghijkl'[i]}") for i in range(12)), (20, ""), (21, ""),
                   (22, ("long " * 60_000).strip()), (23, ""), (24, "Read all of our latest stories every day"), (24, "a < b")]
    assert main_text(pages.limit(0)).collect() == []


def test_a_large_host_gives_the_same_text(spark, monkeypatch):
    # Made-up pages without an article; each notice stands on two of them.
    rows = [(i, f"http://big.example/{i}", f"<p>page {i} has words of its own like w{i} x{i} y{i}</p>"
             f"<p>notice {i // 2} appears on exactly two pages of this host {i // 2}</p>") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole = {r.page_id: r.text for r in module.main_text(pages).collect()}
    monkeypatch.setattr(module, "GROUP_BYTES", 1000)
    assert {r.page_id: r.text for r in module.main_text(pages).collect()} == whole
    assert not any("notice" in text for text in whole.values())


def test_copies_do_not_repeat_each_other(spark, monkeypatch):
    text = "This made-up page has no article but tells a story of its own"
    rows = [(i, f"http://copy.example/{i}", f"<p>{text}</p>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for size in (module.GROUP_BYTES, 500):
        monkeypatch.setattr(module, "GROUP_BYTES", size)
        assert {r.text for r in module.main_text(pages).collect()} == {text}


def test_malformed_pages_take_linear_time():
    started = time.monotonic()
    for unit in ("<a ", "</", '<a "', "<!", "<a b='"):
        page_blocks(unit * (1_000_000 // len(unit)))
    assert time.monotonic() - started < 60

"""Ranked search against a step-by-step version and SQL."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetscan.llm import lexical_search
from fleetscan.llm.lexical_search import BEST_DOCUMENTS_SQL, best_documents, best_documents_query
from tests.llm.sql import assert_equals_sql

DOCS, ITEMS = "doc_id long, text string, score int, terms string", "item_id long, text string, rank int"


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def terms(text: str | None) -> Counter:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    bags = [(i, b) for i, text in docs if (b := terms(text))]
    total, held = sum(b.total() for _, b in bags), Counter(t for _, b in bags for t in b)
    out = []
    for item in {i for i, _ in items}:
        wanted = sum((terms(text) for i, text in items if i == item), Counter())
        found = []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * len(bags) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t, n in wanted.items() if t in bag)
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda x: (x[:2], x[2] or 0))[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture
def small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 50)
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("k,block", [(20, 10**6), (3, 10**6), (7, 60)])
def test_equal_to_plain_version(spark, small_batches, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    rng = random.Random(k)
    words = ["the", "The", "fox", "FOX", "café", "CAFÉ", "漢字", "x1", "a_b", "don't", "rare", "owl", "den", "sea"] + ["filler", "more"] * 4
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 12)))) for i in range(500)]
    docs += [(i, "the fox in the den") for i in range(900, 960)] + [(5, docs[5][1]), (5, "fox fox"), (None, "owl"), (None, "owl")]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "owl " * 100_000)]
    items = [(1, "The fox's DEN"), (2, "owl, owl; café"), (3, None), (4, ""), (5, "unheard of"), (6, "漢字 x1"), (6, "a_b"),
             (7, "the the the"), (None, "rare sea"), (8, "the fox"), (9, "den rare x1 owl")]
    found = best_documents(spark.createDataFrame([(*r, 1, "x") for r in docs], DOCS).repartition(6),
                           spark.createDataFrame([(*r, 1) for r in items], ITEMS), k)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []


def test_query_equals_sql(spark, sf001):
    assert_equals_sql(best_documents_query(spark, sf001), BEST_DOCUMENTS_SQL, sf001, "documents", "benchmark")

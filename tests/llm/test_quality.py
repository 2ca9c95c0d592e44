"""The quality model against a plain Kneser-Ney formula, and its accuracy on held-out text."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from fleetscan.llm.quality import (ANY, BUNDLE, CLASSES, LANG, OWN_LANG, PRIOR_DOCS, PRIOR_PAIRS, QualityModel, _character_class, count_grams,
                                   judge_labelled, judge_quality, keep_good, kneser_ney, measured, store_bundles, train_quality)
from fleetscan.llm.text import read_table


def plain_chance(texts: list[str], order: int):
    """p(last | others) by the textbook recursion over dictionaries."""
    streams = [[_character_class(ord(c)) for c in " " * (order - 1) + t + " "] for t in texts]
    levels = {order: Counter(tuple(s[i:i + order]) for s in streams for i in range(len(s) - order + 1))}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    cuts, totals = {}, {}
    for n, counts in levels.items():
        n1, n2, n3, n4 = (max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts[n] = [min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        totals[n] = defaultdict(lambda: [0, 0.0])
        for g, c in counts.items():
            totals[n][g[:-1]][0] += c
            totals[n][g[:-1]][1] += cuts[n][min(c, 3) - 1]

    def chance(gram: tuple[int, ...]) -> float:
        if not gram:
            return 1 / CLASSES
        n, lower = len(gram), chance(gram[1:])
        if gram[:-1] not in totals[n]:
            return lower
        total, left = totals[n][gram[:-1]]
        count = levels[n].get(gram, 0)
        return (count - cuts[n][min(count, 3) - 1] if count else 0) / total + left / total * lower

    return chance


def test_chances_equal_the_formula(spark):
    texts = ["The cat sat on the mat, and the dog sat too.", "A cat can't sit 12 times!", "ça va"]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").coalesce(1)
    bits = kneser_ney(count_grams(docs, 3), 3)
    assert set(bits) == {"en", ANY}
    chance, rng = plain_chance(texts, 3), random.Random(1)
    for gram in [tuple(rng.randrange(CLASSES) for _ in range(3)) for _ in range(300)] + [(2, 0, 19), (27, 2, 0), (18, 0, 19)]:
        number = (gram[0] * CLASSES + gram[1]) * CLASSES + gram[2]
        assert 2.0 ** -float(bits["en"][number]) == pytest.approx(chance(gram), rel=1e-4)
    assert np.allclose((2.0 ** -bits["en"].astype(float)).reshape(-1, CLASSES).sum(1), 1, atol=1e-4)


def test_held_out_accuracy(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    unseen = labels.filter("doc_id % 3 = 0")
    found = judge_quality(docs, train_quality(docs, labels.filter("doc_id % 3 != 0"))).join(unseen, "doc_id").toPandas()
    assert found.keep[(found.quality == 1) & (found.toxic == 0)].mean() > 0.95
    assert found.keep[found.quality == 0].mean() < 0.35
    assert found.keep[(found.toxic == 1) & (found.lang == "en")].mean() < 0.2


def test_insults_are_found_in_every_language(spark):
    # Made-up text: random words of each language, with rare insults that are invented too.
    rng, rows = random.Random(7), []
    for lang, words, insults in (("en", "stone river green house light", "blorkhead snagwit mudbrain"),
                                 ("de", "stein fluss grün haus licht", "blorkkopf schnagel matschhirn"),
                                 ("fr", "pierre fleuve vert maison lumière", "blorquet snagoir bouecerveau"),
                                 ("es", "piedra río verde casa luz", "blorcón esnagón sesolodo")):
        for i in range(240):
            text = rng.choices(words.split(), k=200)
            if i % 6 == 0:
                for insult in rng.sample(insults.split(), 2):
                    text.insert(rng.randrange(200), insult)
            rows.append((len(rows), lang, " ".join(text), 1, int(i % 6 == 0)))
    found = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int, toxic int")
    judged = judge_quality(found, train_quality(found, found.filter("doc_id % 5 != 0"))).join(found.drop("lang", "text"), "doc_id").toPandas()
    unseen = judged[judged.doc_id % 5 == 0]
    for lang, part in unseen.groupby("lang"):
        assert not part.keep[part.toxic == 1].any(), lang
        assert part.keep[part.toxic == 0].mean() > 0.9, lang


def test_measures_equal_the_formula(spark):
    # Made-up text; the last documents stand for toxic ones.
    rng = random.Random(2)
    words = ["one", "two", "three", "four", "five", "six", "Café", "...", "%"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    texts = [t + " bad" * (i >= 50) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate([*texts, "two new three bad one"])], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 50)) for i in range(60)], "doc_id long, quality int, toxic int")
    model = train_quality(docs, labels)
    got = judge_quality(docs, model).toPandas().set_index("doc_id")
    split = [t.lower().split() for t in texts]
    one, two = Counter(w for t in split[:50] for w in t), Counter(p for t in split[:50] for p in zip(t, t[1:]))
    good, bad = (Counter(w for t in part for w in set(t)) for part in (split[:50], split[50:]))
    spelling = plain_chance(texts[:50], model.order)
    for i, text in enumerate([*texts, "two new three bad one"]):
        bits, odds, last, stream = 0.0, [], None, [_character_class(ord(c)) for c in " " * (model.order - 1) + text + " "]
        at = 0
        for word in text.split():
            at = text.index(word, at)
            spelled = np.prod([spelling(tuple(stream[k:k + model.order])) for k in range(at, at + len(word) + 1)])
            at += len(word)
            word = word.lower()
            chance = (one[word] + len(one) * spelled) / (sum(one.values()) + len(one))
            bits -= np.log2((two[last, word] + PRIOR_PAIRS * chance) / (one[last] + PRIOR_PAIRS))
            odds.append(np.log2((bad[word] + PRIOR_DOCS / 6) / (good[word] + PRIOR_DOCS * 5 / 6) * 5))
            last = word
        chars = sum(len(w) + 1 for w in text.split())
        expected = (bits + model.prior_chars * model.usual["en"]) / (chars + model.prior_chars)
        assert np.log2(got.perplexity[i]) == pytest.approx(expected, rel=1e-4)
        assert got.toxic_odds[i] == pytest.approx(sum(sorted(odds)[-3:]), rel=1e-6)


def test_a_single_toxic_passage_is_enough(spark):
    # Made-up text: random words, some of them with an insult among them.
    rng = random.Random(5)
    words = ["stone", "river", "green", "house", "light", "under", "paper", "wind"]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(400)]
    toxic = [t[:300] + " you idiot " + t[300:] for t in texts[300:]]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts[:300] + toxic)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(350)], "doc_id long, quality int, toxic int")
    found = judge_quality(docs, train_quality(docs, labels)).toPandas().set_index("doc_id")
    assert not found.keep[found.index >= 350].any()
    assert found.keep[found.index < 300].mean() > 0.95


def test_every_label_counts(spark):
    # One text in 3000 is German: enough for limits of its own only if all labelled ones are used.
    docs = spark.range(400_000).selectExpr("id AS doc_id", "if(id % 3000 = 0, 'de', 'en') AS lang", "concat('text ', id % 10) AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    assert set(train_quality(docs, labels).limit) == {"de", "en", ANY}


def test_odd_rows(spark):
    schema = "doc_id long, lang string, text string, bits int"
    rows = [(i, "en", f"Some plain words here, number {i}.", 1) for i in range(200)]
    plain = "Some plain words here, number 155."
    odd = [(900, None, plain, 1), (901, "xx", None, 1), (902, "en", "", 1), (903, "en", " \n", 1),
           (None, "en", plain, 1), (904, "en", "@#$%^&*" * 50_000, 1), (904, "en", plain, 1)]
    docs = spark.createDataFrame(rows + odd, schema)
    labels = spark.createDataFrame([(i, 1, None) for i in range(200)] + [(0, 1, 0)], "doc_id long, quality int, toxic int")
    model = train_quality(docs, labels)
    got = sorted((r.doc_id or 0, r.keep, r.perplexity is None) for r in judge_quality(docs.filter("doc_id IS NULL OR doc_id >= 900"), model).collect())
    assert got == [(0, True, False), (900, True, False), (901, False, True), (902, False, True), (903, False, True),
                   (904, False, False), (904, True, False)]
    assert keep_good(docs, model).columns == docs.columns
    unlabelled = train_quality(docs, labels.limit(0))
    assert keep_good(docs, unlabelled).count() == len(rows) + len(odd) - 3
    assert judge_quality(docs.limit(0), unlabelled).collect() == []


def test_one_pass_shuffles_no_text(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    together, apart = judge_labelled(docs, labels).toPandas(), judge_quality(docs, train_quality(docs, labels)).toPandas()
    together, apart = (x.sort_values("doc_id", ignore_index=True) for x in (together, apart))
    assert np.allclose(together.perplexity, apart.perplexity, rtol=1e-6, equal_nan=True) and (together.keep == apart.keep).all()
    stored = store_bundles(docs, 16)
    plan = stored.groupBy(BUNDLE).applyInArrow(lambda table: table, stored.schema)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


class Recorder:
    """Stands for any DataFrame and keeps the functions that would run on its groups."""

    schema = StructType([])

    def __init__(self):
        self.functions = []

    def applyInArrow(self, function, schema):
        self.functions.append(function)
        return self

    def __getattr__(self, name):
        return lambda *args, **kwargs: self


def test_a_bundle_is_measured_in_little_memory():
    # Made-up text: random words, a third of the documents trusted.
    rng, n, shards = np.random.default_rng(3), 2000, 8
    words = np.array(["".join(x) for x in rng.choice(list("abcdefghij"), (5000, 5))])
    texts = [" ".join(rng.choice(words, 700)) for _ in range(n)]
    docs = pa.table({"doc_id": np.arange(n), "text": texts, BUNDLE: np.zeros(n, np.int64), LANG: [ANY] * n, OWN_LANG: [ANY] * n})
    marks = pa.table({"doc_id": np.arange(0, n, 3), "toxic": np.arange(0, n, 3) % 10 == 0})
    recorder = Recorder()
    measured(recorder, recorder, QualityModel(4, 60, {ANY: np.ones(CLASSES ** 4, np.float32)}, None, shards, 600, 67), [])
    ask, answer, judge = recorder.functions
    asked = ask(docs, marks)
    answers = pa.concat_tables([*(answer(asked.slice(i, 1)) for i in range(shards)), marks], promote_options="default")
    tracemalloc.start()
    try:
        assert judge(docs, answers).num_rows == n
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))

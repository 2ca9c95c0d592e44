"""Personal data against the rules as plain patterns. All addresses and numbers are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from fleetscan.llm.personal_data import (KINDS, LABELS, ShapeField, base_spans, find_spans, personal_data, redact, redact_documents,
                                         shape_words, standard_field, train_field)

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            twice = [sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and sum(twice) % 10 == 0 or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_base_spans_equal_the_patterns():
    rng = random.Random(9)
    parts = ["a.b@c.de", "x@y", "@", "+", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8",
             "+1 (555) 010-9999", "+44", " ", "-", ".", "0", "12", "é", "\n", "a%", "b", "00000000000000", "007.0.0.01"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert base_spans(text) == plain_spans(text), text
    long = "1" * 300_000 + " " + "a@" * 100_000 + "+1" * 50_000
    assert base_spans(long) == []


def test_decoding_finds_the_best_path():
    rng = np.random.default_rng(2)
    words = shape_words(["one 22 a@b.c\nx +1 y", "", "3.3 (4)"])
    model = ShapeField(rng.normal(size=(211, LABELS)), rng.normal(size=(LABELS, LABELS)))
    scores, found = model.weights[words.features].sum(1), model.decode(words)
    for a, b in zip(words.lines, np.append(words.lines[1:], len(found))):
        value = lambda path: sum(scores[a + i, y] for i, y in enumerate(path)) + sum(model.steps[x, y] for x, y in zip(path, path[1:]))
        assert tuple(found[a:b]) == max(itertools.product(range(LABELS), repeat=b - a), key=value)


def test_gradient_is_the_slope_of_the_likelihood():
    rng = np.random.default_rng(3)
    words, labels = shape_words(["one 22 a@b.c", "x +1"]), np.array([0, 1, 2, 0, 4])
    model = ShapeField(rng.normal(size=(211, LABELS)), rng.normal(size=(LABELS, LABELS)))

    def likelihood() -> float:
        scores, total = model.weights[words.features].sum(1), 0.0
        for a, b in zip(words.lines, np.append(words.lines[1:], len(labels))):
            value = lambda p: sum(scores[a + i, y] for i, y in enumerate(p)) + sum(model.steps[x, y] for x, y in zip(p, p[1:]))
            total += value(labels[a:b]) - np.logaddexp.reduce([value(p) for p in itertools.product(range(LABELS), repeat=b - a)])
        return total

    slopes = model.gradient(words, labels)
    for table, slope in zip((model.weights, model.steps), slopes):
        for at in [(int(words.features[1, 0]), 1), (int(words.features[2, 2]), 2)] if table is model.weights else [(1, 2), (0, 4)]:
            before = likelihood()
            table[at] += 1e-5
            assert (likelihood() - before) / 1e-5 == pytest.approx(slope[at], abs=1e-3)
            table[at] -= 1e-5


@pytest.fixture(scope="module")
def model():
    return standard_field()


def test_field_recovers_held_out_spans(model):
    rng, hits = random.Random(4), 0
    for _ in range(100):  # card numbers with a wrong check digit, which no rule finds
        number = "".join(rng.choice("123456789") for _ in range(16))
        text = f"the number {number} was given"
        if not base_spans(text):
            hits += bool(model.decode(shape_words([text]))[2] == KINDS.index("card") + 1)
    assert hits > 80
    assert not model.decode(shape_words(["plain words, with some 12 numbers (and signs) in 2024."])).any()


def test_secrets_are_found(model):
    rng, hits = random.Random(6), 0
    for _ in range(200):  # made-up keys
        key = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice((32, 40, 64))))
        text = rng.choice(("the key = {} is new", 'token = "{}"', "secret: {}.", "clave {} de hoy")).format(key)
        hits += any(kind == KINDS.index("secret") for _, more in find_spans([text], model) for _, kind, _ in more)
    assert hits > 190


def test_odd_rows(spark, model):
    rows = [(1, None, 5, "x"), (2, "", 0, "x"), (None, "mail a@b.example now", 1, "x"), (3, "é\n+1 (555) 010-9999.", None, "x"),
            (3, "word " * 50_000 + "10.0.0.1", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, base string")
    got = {(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base) for r in personal_data(docs, model).collect()}
    assert got == {(1, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, ""), (None, 1, 0, 0, 0, "email:5:16"), (3, 0, 0, 0, 1, "phone:2:19"),
                   (3, 0, 1, 0, 0, "ip:250000:250008")}
    clean = {(r.doc_id, r.text, r.n_chars) for r in redact_documents(docs, model).collect()}
    assert {(1, None, None), (2, "", 0), (None, "mail [EMAIL] now", 16), (3, "é\n[PHONE].", 10)} < clean
    assert personal_data(docs.limit(0), train_field([])).collect() == []
    assert redact("abcdef", [(1, 0, 3), (2, 1, 4)]) == "a[EMAIL]ef"

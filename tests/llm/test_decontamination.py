"""Edit matching of test items against a plain dynamic programme."""

from __future__ import annotations

import random

from fleetscan.llm import decontamination
from fleetscan.llm.decontamination import best_match, find_leaks, matching_words


def plain_match(pattern: list[str], words: list[str]) -> int:
    """Fewest word edits between the pattern and any run of the words."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for word in words:
        now = [0]
        for i, p in enumerate(pattern, 1):
            now.append(min(row[i - 1] + (p != word), row[i] + 1, now[-1] + 1))
        row = now
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(400):
        pattern = [rng.choice("abc") for _ in range(rng.randint(1, 80))]
        words = [rng.choice("abcd") for _ in range(rng.randint(0, 90))]
        assert best_match(pattern, words)[0] == plain_match(pattern, words)


def test_leaks_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 30)))) for i in range(25)]
    docs = []
    for i in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        inner = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(inner) + 1)
            inner[at:at + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 1)
            inner = inner or ["w0"]
        at = rng.randint(0, len(words))
        docs.append((i, ", ".join(words[:at] + [w.upper() for w in inner] + words[at:]), i))
    got = {(r.doc_id, r.item_id) for r in find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(d, i) for d, text, _ in docs for i, item in items
            if plain_match(matching_words(item), matching_words(text)) <= int(len(item.split()) * 0.15)}
    assert got == want and len(want) > 50


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "one two three"), (4, "x " * 200_000 + "one two three"),
                                  (5, "漢字仮名です"), (5, "漢字仮名です")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "One, two; three!"), (2, "one two three"), (3, None), (4, ""), (5, "..."),
                                   (6, "字仮")], "item_id long, text string")
    got = sorted(((r.doc_id or 0, r.item_id, r.edits) for r in find_leaks(docs, items).collect()))
    assert got == [(0, 1, 0), (0, 2, 0), (4, 1, 0), (4, 2, 0), (5, 6, 0), (5, 6, 0)]
    assert find_leaks(docs, items.limit(0)).collect() == []
    assert find_leaks(docs.limit(0), items).collect() == []


def test_blocks_of_items_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four five")] * 3 + [(None, "six seven eight")] * 2, "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three"), (1, "four five"), (2, "three four"), (None, "seven eight"), (4, "six")],
                                  "item_id long, text string")
    whole = sorted(map(tuple, find_leaks(docs, items).collect()), key=repr)
    assert len(whole) == 10
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 20)
    assert sorted(map(tuple, find_leaks(docs, items).collect()), key=repr) == whole

"""Removal of repeated windows against a dictionary of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetscan.llm.repeats import distinct_pairs, group_windows, without_repeats


def plain(rows: list[tuple], width: int) -> dict[int, tuple[int, int, str]]:
    texts = {i: (t or "").encode().split() for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - width + 1):
            first.setdefault(tuple(texts[i][k:k + width]), i)
    out = {}
    for i, words in texts.items():
        gone = {j for k in range(len(words) - width + 1) if first[tuple(words[k:k + width])] < i for j in range(k, k + width)}
        out[i] = len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
    return out


@pytest.mark.parametrize("letters,width", [("ab", 13), ("abcdefgh", 13), ("abc", 9), ("abcd", 20)])
def test_equal_to_all_windows(spark, letters, width):
    rng = random.Random(letters)
    passages = [[rng.choice(letters) for _ in range(rng.randint(5, 60))] for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 250):
        words: list[str] = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice(letters)] * rng.randint(0, 20) if rng.random() < 0.3 else []
            words += rng.choice(passages)[rng.randint(0, 9):]
            words += [rng.choice(letters) for _ in range(rng.randint(0, 15))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(docs.repartition(5), width).collect()}
    assert got == plain(rows, width)


def test_windows_are_compared_by_whole_names():
    *_, count, _, names = group_windows([" ".join(f"w{i}" for i in range(100)).encode()], 13)
    assert names.shape == (88, 2) and len(np.unique(names)) == 2 * 88
    assert count.sum() == 88
    # Windows that agree in one name only are different ones.
    same = np.array([[5, 1], [5, 2], [4, 9], [5, 1]], np.uint64)
    distinct, at = distinct_pairs(same)
    assert distinct.tolist() == [[4, 9], [5, 1], [5, 2]] and at.tolist() == [1, 2, 0, 1]


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(1, None), (2, ""), (3, line), (3, line), (4, "é " + line), (None, line), (5, "a " * 30_000)]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 20, 0), (1, 0, 0), (2, 0, 0), (3, 20, 0), (3, 20, 0), (4, 21, 20), (5, 30_000, 0)]
    assert without_repeats(spark.createDataFrame([], schema)).collect() == []
    with pytest.raises(ValueError):
        without_repeats(spark.createDataFrame(rows, schema), 5)

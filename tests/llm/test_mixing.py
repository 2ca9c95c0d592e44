"""Mixing against a step-by-step version of the sharing rule."""

from __future__ import annotations

import random

import pytest

from fleetscan.llm.mixing import allot, mixed_documents


def plain_targets(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, epochs=2.0) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > epochs * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = epochs * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    names = ["b", "a", "é", "Z", None, "", "big"]
    rows = [(i, rng.choice(names + ["big"] * 5), " ".join(["w"] * rng.randint(0, 40)) or None, i) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = allot(docs).collect()
    assert len(got) == len(rows)
    sizes: dict[str | None, int] = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(want[r.row.source])
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[r.row.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 20
    again = {r.row.doc_id: r.taken for r in allot(docs.repartition(5)).collect()}
    assert again == {r.row.doc_id: r.taken for r in got}
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r.copies for r in got)


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    assert allot(spark.createDataFrame([], schema)).collect() == []
    empty = allot(spark.createDataFrame([(1, None, None), (None, "a", " ")], schema)).collect()
    assert [(r.size, r.target, r.taken) for r in empty] == [(0, 0.0, 0)] * 2
    equal = allot(spark.createDataFrame([(1, "a", "x y")] * 4, schema)).collect()
    assert sum(r.taken for r in equal) == 12

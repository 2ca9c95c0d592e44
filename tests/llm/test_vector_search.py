"""Top-k search against all inner products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetscan.llm import vector_search
from fleetscan.llm.vector_search import top_k


def plain(rows: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, int]]]:
    scaled = {i: [math.floor(64 * x) for x in v] for i, v in rows.items()}
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items()
                  if i != q and len(v) == len(scaled[q])]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("shard", [200, 16_384])
def test_equal_to_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    rng = random.Random(shard)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(8)]
    rows = {i: [x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for i in range(1200)}
    rows |= {i: [0.5] * 16 for i in range(1200, 1500)}  # many ties
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows.items()], "vec_id long, embedding array<double>, shard int")
    got: dict[int, list] = {}
    for r in top_k(frame, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == plain(rows, [i for i in rows if i % 10 == 0], 7)


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    good = {0: [1.0, -1.0], 1: [0.5, 0.5], 2: [-0.01, 0.0], 3: [1.0]}
    rows = [*good.items(), (1, good[1]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]),
            (None, [1.0, 1.0])]
    got = [(r.query_id, r.vec_id, r.score) for r in top_k(spark.createDataFrame(rows, schema), F.lit(True)).collect()]
    want = plain(good, list(good), 20)
    assert sorted(got) == sorted((q, i, s) for q, found in want.items() for i, s in found)
    assert top_k(spark.createDataFrame([], schema), F.lit(True)).collect() == []


@pytest.mark.parametrize("large", [1e9, 3e7, 1e300])
def test_large_components_are_exact(spark, large):
    rng = random.Random(3)
    rows = {i: [rng.gauss(0, 0.3) for _ in range(5)] for i in range(400)}
    rows |= {400 + i: [rng.choice((large, -large, large / 3, 1.0)) for _ in range(5)] for i in range(8)}
    end = 2**63 - 1

    def clip(x: int) -> int:
        return max(-end, min(x, end))

    scaled = {i: [max(-2**63, min(math.floor(64 * x), end)) for x in v] for i, v in rows.items()}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in top_k(frame, F.col("vec_id") % 20 == 0, k=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: sorted(((i, clip(sum(a * b for a, b in zip(scaled[q], v)))) for i, v in scaled.items() if i != q),
                      key=lambda x: (-x[1], x[0]))[:6] for q in scaled if q % 20 == 0}
    assert got == want

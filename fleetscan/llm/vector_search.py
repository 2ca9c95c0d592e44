"""Exact top-k search by inner product with KD-trees.

The candidates are dealt over shards of bounded size. Each shard builds a
KD-tree: nodes are halved at the median of their widest dimension and keep
tight bounding boxes. The highest inner product that a query can have with
anything in a box bounds the node, so a search visits the most promising
nodes first and stops when no box can beat its k-th best score.

Queries meet the shards in blocks. A first pass over one shard gives each query
a k-th score that the other shards start with, which lets them skip most boxes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscan.llm.text import read_table
from fleetscan.session import checkpoint_root

#: Vectors in a shard and queries in a block, about.
SHARD, QUERY_BLOCK = 16_384, 4096
LEAF = 128
#: Up to this size, sums of products are exact in doubles.
EXACT = 2.0 ** 53
#: The highest score; higher ones count as this, and likewise below zero.
TOP_SCORE = 2 ** 63 - 1


class KdTree:
    """Median splits with tight bounding boxes over integer vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.arange(len(vectors))
        self.low, self.high, self.span, self.children = [], [], [], []
        todo = [(0, len(vectors))]
        while todo:
            begin, end = todo.pop()
            part = vectors[order[begin:end]]
            low, high = part.min(0), part.max(0)
            self.low.append(low)
            self.high.append(high)
            self.span.append((begin, end))
            if end - begin > LEAF and (high > low).any():
                middle = (end - begin) // 2
                order[begin:end] = order[begin:end][np.argpartition(part[:, np.argmax(high - low)], middle)]
                todo += [(begin, begin + middle), (begin + middle, end)]
                self.children.append(True)
            else:
                self.children.append(False)
        self.whole, self.vectors, self.ids = vectors[order], vectors[order].astype(np.float64), ids[order]
        # Nodes were numbered as they were taken from the stack; find both halves of each by their spans.
        number = {span: i for i, span in enumerate(self.span)}
        self.children = [
            (number[b, b + (e - b) // 2], number[b + (e - b) // 2, e]) if inner else None
            for (b, e), inner in zip(self.span, self.children)]

    def _scores(self, rows: slice, query: np.ndarray, exact: bool) -> np.ndarray:
        found = self.vectors[rows] @ query.astype(np.float64)
        if exact:
            return found.astype(np.int64)
        # Sums of 64-bit products are exact if the result fits; others are taken one by one.
        scores = self.whole[rows] @ query
        for i in np.flatnonzero(np.abs(found) > 2.0 ** 62):
            score = sum(a * b for a, b in zip(self.whole[rows][i].tolist(), query.tolist()))
            scores[i] = max(-TOP_SCORE, min(score, TOP_SCORE))
        return scores

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query its best (scores, ids); scores below ``floor`` may be left out."""
        plus, minus = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
        high, low = np.array(self.high, np.float64).T, np.array(self.low, np.float64).T
        bounds, size = plus @ high + minus @ low, plus @ np.abs(high) - minus @ np.abs(low)
        largest = (plus - minus) @ np.maximum(np.abs(high[:, 0]), np.abs(low[:, 0]))
        exact = bool(largest.max(initial=0) < EXACT)
        if not exact:
            bounds += size * 1e-9  # more than rounding can take away
        for query, query_id, bound, kth in zip(queries, own, bounds, floor):
            scores, ids = np.empty(0, np.int64), np.empty(0, np.int64)
            heap = [(-bound[0], 0)]
            while heap and min(-heap[0][0], TOP_SCORE) >= kth:
                _, node = heapq.heappop(heap)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(heap, (-bound[child], child))
                    continue
                rows = slice(*self.span[node])
                found = self._scores(rows, query, exact)
                good = (found >= kth) & (self.ids[rows] != query_id)
                if good.any():
                    scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[rows][good])
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                    if len(scores) == k:
                        kth = max(kth, scores[-1])
            yield scores, ids


def _search(parts: DataFrame, k: int) -> DataFrame:
    """Search in each group of rows (shard, block) that holds the vectors of a shard and a block of queries."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array(pdf["vector"].tolist(), np.int64).reshape(len(pdf), -1)
        asks = pdf["asks"].to_numpy(bool)
        out = []
        if asks.any() and not asks.all():
            ids, floor = pdf["vec_id"].to_numpy(np.int64), pdf["floor"].to_numpy(np.int64)
            tree = KdTree(vectors[~asks], ids[~asks])
            for query_id, (scores, found) in zip(ids[asks], tree.search(vectors[asks], ids[asks], k, floor[asks])):
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return parts.groupBy("size", "shard", "block").applyInPandas(run, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``is_query`` selects.

    Components x count as ``floor(scale * x)``, x taken as a double. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query with fewer candidates gets them all. A query
    never finds its own vec_id. Rows with a null vec_id, a null vector or a
    component that is null or not finite take no part. Scores are exact; scaled
    components and scores beyond the range of a long count as its ends. Vectors are
    compared with vectors of the same length. Exact repeats of a row count once.
    """
    checkpoint_root(vectors.sparkSession)
    fits = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    points = vectors.filter(fits).select("vec_id", scaled.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    points = points.distinct().withColumn("size", F.size("vector")).checkpoint()
    counts = points.groupBy("size").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"),
                                        F.ceil(F.count_if("asks") / QUERY_BLOCK).cast("int").alias("blocks"))
    dealt = points.join(F.broadcast(counts), "size").filter("blocks > 0")
    shard, block = (F.pmod(F.xxhash64("vec_id", F.lit(i)), F.col(n)).cast("int") for i, n in ((1, "shards"), (2, "blocks")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    none = F.lit(-TOP_SCORE)
    base = dealt.withColumn("shard", shard).withColumn("block", every("blocks")).select(
        "size", "shard", "block", "vec_id", "vector", F.lit(False).alias("asks"), none.alias("floor"))
    asked = dealt.filter("asks").withColumn("block", block)

    start = asked.select("size", F.lit(0).alias("shard"), "block", "vec_id", "vector", "asks", none.alias("floor"))
    first = _best(_search(base.filter("shard = 0").unionByName(start), k), k).checkpoint()
    floors = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    later = asked.filter("shards > 1").join(floors, "vec_id", "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(1), F.col("shards") - 1))).select(
        "size", "shard", "block", "vec_id", "vector", "asks", F.coalesce("kth", none).alias("floor"))
    rest = _search(base.filter("shard > 0").unionByName(later), k)
    return _best(first.drop("rank").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def top_k_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every vec_id that 20 divides."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)

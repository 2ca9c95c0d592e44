"""Ranked search for the documents that share the most telling terms with each item.

Only the items' own terms matter for a score, besides the document's length. So
each document is reduced to its bag: how often it holds each of these terms.
Documents with equal bags and equal length factors have equal scores for every
item. They form a class, found by hash and verified by comparing the bags, and
each class is scored once. An item's best classes are then expanded to their
documents in order of id.

Each task keeps the k best classes of each item while it reads, so what it passes
on is bounded by the items, however many documents there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscan.llm.text import arrow_map, chunks, read_table, utf8
from fleetscan.session import new_run_dir

#: Items with more characters than this, or more items than this, are searched in several blocks.
BLOCK_CHARS = 1_000_000
BLOCK_ITEMS = 5_000
#: Scores computed at a time.
SCORES = 2_000_000

#: Terms are runs of letters and digits and of all characters beyond ASCII, with A to Z in lower case.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

_RESULT = "item_id long, rank int, doc_id long, score long"
_CLASS = ["bag_hash", "length_factor", "terms", "counts"]


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def document_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents that have a term: ``doc_id``, ``length`` in terms, and the vocabulary's ``terms`` with their ``counts``."""
    def bags(texts: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
        words = [split_terms(text) for text in texts]
        lengths = [len(w) for w in words]
        term = np.array([vocabulary.get(x, -1) for w in words for x in w], np.int64)
        row = np.repeat(np.arange(len(texts)), lengths)
        pair, counts = np.unique((row * len(vocabulary) + term)[term >= 0], return_counts=True)
        row, term = np.divmod(pair, len(vocabulary))
        return lengths, np.bincount(row, minlength=len(texts)), term, counts

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        texts = utf8(batch.column("text"))
        lengths, sizes, terms, counts = zip(*(bags(texts[part]) for part in chunks([len(t) for t in texts])))
        ends = pa.array(np.append(0, np.cumsum(np.concatenate(sizes))), pa.int32())
        return {"doc_id": batch.column("doc_id"), "length": pa.array(sum(lengths, []), pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms), pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int32()))}

    return arrow_map(docs, ["doc_id", "text"], "doc_id long, length long, terms array<int>, counts array<int>",
                     rows).filter("length > 0")


class BestClasses:
    """The k best classes of each item among those seen so far, equal scores by the smallest id in the class."""

    def __init__(self, weights: dict[int, list[tuple[int, int]]], n_items: int, k: int):
        self.weights = {term: np.array(found, np.int64).T for term, found in weights.items()}
        self.n_items, self.k = n_items, k
        self.enough = np.ones(n_items, np.int64)
        # Columns: item, score, whether all ids are null, smallest id, hash.
        self.best = np.zeros((5, 0), np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        step = max(1, SCORES // self.n_items)
        for start in range(0, batch.num_rows, step):
            self._add(batch.slice(start, step))

    def _add(self, batch: pa.RecordBatch) -> None:
        terms, counts = (batch.column(name) for name in ("terms", "counts"))
        row = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length_factor = batch.column("length_factor").to_numpy()[row]
        part = 1_000_000_000 * count // (1000 * count + 12 * length_factor)
        scores = np.zeros((len(terms), self.n_items), np.int64)
        order = np.argsort(term, kind="stable")
        first = np.flatnonzero(np.diff(term[order], prepend=-1))
        for here in np.split(order, first[1:]):
            items, weights = self.weights[int(term[here[0]])]
            scores[np.ix_(row[here], items)] += part[here, None] * weights
        row, item = np.nonzero(scores >= self.enough)
        ids = batch.column("first_doc")
        new = np.stack([item, scores[row, item], ids.is_null().to_numpy(zero_copy_only=False)[row],
                        ids.fill_null(0).to_numpy()[row], batch.column("bag_hash").to_numpy()[row]])
        both = np.concatenate((self.best, new), axis=1)
        both = both[:, np.lexsort((both[3], both[2], -both[1], both[0]))]
        place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        last = both[:, place == self.k - 1]
        self.enough[last[0]] = last[1]
        self.best = both[:, place < self.k]


def _search(docs: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    spark = docs.sparkSession
    bags_of_items: dict[int | None, Counter] = {}
    for item_id, text in items:
        bags_of_items.setdefault(item_id, Counter()).update(split_terms(text.encode()))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*bags_of_items.values())))}
    if not vocabulary:
        return spark.createDataFrame([], _RESULT)

    path = new_run_dir(spark, "bags")
    document_bags(docs, vocabulary).write.parquet(path)
    bags = spark.read.parquet(path)
    n_docs, length = bags.agg(F.count("*"), F.sum("length")).first()
    if not n_docs:
        return spark.createDataFrame([], _RESULT)
    # One row per term of the items.
    held = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights: dict[int, list[tuple[int, int]]] = {}
    for item, bag in enumerate(bags_of_items.values()):
        for word, times in bag.items():
            if n := held.get(vocabulary[word]):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                weights.setdefault(vocabulary[word], []).append((item, weight * times))

    factor = F.expr(f"75 + (25L * length * {n_docs}L) div {length}L")
    bags = bags.filter(F.size("terms") > 0).withColumn("length_factor", factor)
    bags = bags.withColumn("bag_hash", F.xxhash64("length_factor", "terms", "counts"))
    classes = bags.groupBy(*_CLASS).agg(F.min("doc_id").alias("first_doc"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestClasses(weights, len(bags_of_items), k)
        for batch in batches:
            found.add(batch)
        item, score, no_id, first_doc, bag_hash = found.best
        yield pa.RecordBatch.from_pydict({"item": item, "score": score, "first_doc": pa.array(first_doc, mask=no_id > 0),
                                          "bag_hash": bag_hash})

    by_item = Window.partitionBy("item")
    chosen = classes.mapInArrow(best, "item long, score long, first_doc long, bag_hash long").withColumn(
        "place", F.row_number().over(by_item.orderBy(F.desc("score"), F.asc_nulls_last("first_doc"), "bag_hash")))
    chosen = chosen.filter(F.col("place") <= k).drop("place").checkpoint()

    # Of each class, only the k smallest ids can be among an item's k best.
    in_class = Window.partitionBy(*_CLASS).orderBy(F.asc_nulls_last("doc_id"))
    wanted = F.broadcast(chosen.select("bag_hash").distinct())  # k hashes an item at most
    members = bags.join(wanted, "bag_hash", "left_semi")
    members = members.withColumn("place", F.row_number().over(in_class)).filter(F.col("place") <= k)
    members = members.withColumn("first_doc", F.min("doc_id").over(Window.partitionBy(*_CLASS)))
    members = members.select("bag_hash", F.col("first_doc").alias("first"), "doc_id")
    found = chosen.join(members, "bag_hash").filter(F.col("first").eqNullSafe(F.col("first_doc")))
    found = found.withColumn("rank", F.row_number().over(by_item.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))))
    names = spark.createDataFrame(list(enumerate(bags_of_items)), "item long, item_id long")
    return found.filter(F.col("rank") <= k).join(names, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores
    rank by id. A score adds up, over the item's terms with repeats, the term's
    weight (higher for terms that few documents hold) times a share that grows with
    its count in the document and falls with the document's length. Scores are whole
    numbers.

    Rows of ``items`` with equal ids make one item with all their terms. Every row of
    ``docs`` is a document; repeated rows rank next to each other, rows without id
    after the others of equal score. Null, empty and termless texts have no score, on
    either side. Other columns are ignored.
    """
    items = items.select("item_id", "text").filter("text IS NOT NULL")
    n_items, chars = items.agg(F.count("*"), F.sum(F.length("text"))).first()
    blocks = 1 + max((chars or 0) // BLOCK_CHARS, n_items // BLOCK_ITEMS)
    found = [_search(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect(), k)
             for i in range(blocks)]
    return reduce(DataFrame.union, found)


def best_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: What ``best_documents_query`` returns, in DuckDB's SQL.
BEST_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
factors AS (SELECT doc_id, 75 + (25 * n * docs) // terms AS m FROM lengths, totals),
counts AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN counts USING (term) JOIN factors USING (doc_id)
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

"""Removal of lines that many documents share.

What is known of the lines seen so far lies in sorted runs of line hashes, each
with the number of documents that hold the line and the largest of their ids. A
new batch of documents is joined with the runs: lines that none of them holds
make a sorted run of their own, the others are noted as seen again. No hash is in
two runs. When a level holds several runs, they are merged into one on the next
level, so the runs to join stay few.

A line's text is never shuffled, only its hash. Document texts are shuffled once,
to meet the lines that they lose.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.text import arrow_map, read_table, utf8
from fleetscan.session import new_run_dir


#: Lines that make up more than one in so many of all lines are joined by broadcast, so at most this many are.
FREQUENT = 50_000


class LineRuns:
    """Levels of sorted runs (line, n_docs, last_doc) under one new folder."""

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout, self.folder = spark, fanout, new_run_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.seen_again: list[str] = []
        self.written = 0

    def _write(self, lines: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/{self.written:06d}"
        lines.write.parquet(path)
        return path

    def _write_run(self, level: int, lines: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._write(lines.repartitionByRange("line").sortWithinPartitions("line")))

    def _lines(self) -> DataFrame:
        return self.spark.read.parquet(*sum(self.levels, []))

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of lines (doc_id, line), each once per document."""
        batch = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            known = self._lines().select("line")
            self.seen_again.append(self._write(batch.join(known, "line", "left_semi")))
            batch = batch.join(known, "line", "left_anti")
        self._write_run(0, batch)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                self._write_run(level + 1, self.spark.read.parquet(*runs))
                runs.clear()

    def shared(self, min_docs: int) -> DataFrame:
        """Lines (line, n_docs, last_doc) that at least ``min_docs`` documents hold."""
        lines = self._lines()
        if self.seen_again:
            again = self.spark.read.parquet(*self.seen_again).groupBy("line").agg(
                F.sum("n_docs").alias("more"), F.max("last_doc").alias("later"))
            lines = lines.join(again, "line", "left").select(
                "line", (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"),
                F.greatest("last_doc", "later").alias("last_doc"))
        return self.spark.read.parquet(self._write(lines.filter(F.col("n_docs") >= min_docs)))


def line_hashes(text: bytes, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key; None for keys of fewer than ``min_chars`` characters.

    The key is the line without white space at its ends and with A to Z in lower case.
    """
    keys = [line.strip().lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(key) if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
            else None for key in keys]


def without_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, except from the last of these.

    Lines are compared without white space at their ends and without regard to the
    case of A to Z; those with fewer than ``min_chars`` characters stay. Returns
    ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``text``, the other lines.

    Every row counts as a document. The last document is the one with the largest
    id; rows that share it all keep the line. Rows with a null id come before all
    others; if only they hold a line, they keep it. A null or empty text is one empty
    line. Other columns are ignored. ``batches`` tells in how many parts the lines are
    taken in; the result does not depend on it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The text's hash keeps apart rows with equal or null ids.
    docs = docs.withColumn("row_hash", F.xxhash64("doc_id", "text"))

    def hashes(batch: pa.RecordBatch) -> dict[str, object]:
        found = [set(line_hashes(text, min_chars)) - {None} for text in utf8(batch.column("text"))]
        row = pa.array([i for i, lines in enumerate(found) for _ in lines], pa.int32())
        return {"doc_id": batch.column("doc_id").take(row), "row_hash": batch.column("row_hash").take(row),
                "line": pa.array([line for lines in found for line in lines], pa.binary())}

    path = new_run_dir(spark, "lines")
    arrow_map(docs, docs.columns, "doc_id long, row_hash long, line binary", hashes).write.parquet(path)
    lines, runs = spark.read.parquet(path), LineRuns(spark)
    for i in range(batches):
        runs.add(lines.filter(F.pmod("row_hash", F.lit(batches)) == i).select("doc_id", "line"))

    # A line that very many documents hold would be one task's work in a shuffled join.
    shared = runs.shared(min_docs)
    is_frequent = F.col("n_docs") > lines.count() // FREQUENT
    frequent = F.broadcast(shared.filter(is_frequent))
    found = lines.join(frequent, "line", "left_anti").join(shared.filter(~is_frequent), "line").unionByName(
        lines.join(frequent, "line"))
    is_last = F.col("doc_id").eqNullSafe(F.col("last_doc"))
    lost = found.filter(~is_last).groupBy("row_hash").agg(F.collect_set("line").alias("lost"))

    def remove(batch: pa.RecordBatch) -> dict[str, object]:
        n_lines, n_dropped, texts = [], [], []
        for text, lost_lines in zip(utf8(batch.column("text")), batch.column("lost").to_pylist()):
            parts = text.split(b"\n")
            n_lines.append(len(parts))
            if lost_lines:
                gone = set(lost_lines)
                parts = [part for part, line in zip(parts, line_hashes(text, min_chars)) if line not in gone]
                text = b"\n".join(parts)
            n_dropped.append(n_lines[-1] - len(parts))
            texts.append(text)
        return {"doc_id": batch.column("doc_id"), "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())}

    return arrow_map(docs.join(lost, "row_hash", "left"), ["doc_id", "text", "lost"],
                     "doc_id long, n_lines long, n_dropped long, text string", remove)


def without_shared_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many it loses because three documents or more hold them, and a digest of the rest."""
    kept = without_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What ``without_shared_lines_query`` returns, in DuckDB's SQL.
WITHOUT_SHARED_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered),
shared AS (
    SELECT key, max(doc_id) AS last_doc FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT doc_id, line, place, last_doc IS NOT NULL AND doc_id <> last_doc AS dropped
    FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

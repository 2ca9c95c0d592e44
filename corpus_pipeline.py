"""From raw documents to a training mix.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on,
with the columns of ``docs``. ``folder`` holds the tables ``documents``,
``labels`` and ``benchmark`` as ``<name>.parquet``. Between the stages the
documents are written as Parquet under the session's checkpoint folder, so a lost
executor costs at most one stage's work.

Every row of ``docs`` is a document of its own, also when ids are null or repeated:
what a stage finds out about one row never removes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm import decontamination, mixing, personal_data, quality, simhash
from fleetscan.llm.text import read_table
from fleetscan.session import new_run_dir

#: The column that numbers the rows of documents within a stage.
ROW = "__row"


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents with a number of their own in column ``ROW``, stored so that it never changes."""
    path = new_run_dir(spark, "numbered")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def by_row(numbered: DataFrame) -> DataFrame:
    """Texts with their row's number as ``doc_id``."""
    return numbered.select(F.col(ROW).alias("doc_id"), "text")


def without_rows(numbered: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose number is not a ``doc_id`` of ``found``."""
    return numbered.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones in their language, and those without text."""
    return quality.keep_good_labelled(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, in whatever order they are stored."""
    numbered = number_rows(spark, docs)
    groups = simhash.near_duplicates(by_row(numbered), shingle=4, distance=4).select(F.col("doc_id").alias(ROW), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), ROW)
    places = numbered.select(ROW, place.alias("place")).join(groups, ROW)
    kept = places.groupBy("component_id").agg(F.min("place")[ROW].alias("kept"))
    return without_rows(numbered, places.join(kept, "component_id").filter(F.col(ROW) != F.col("kept")).select(F.col(ROW).alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, small edits included."""
    numbered = number_rows(spark, docs)
    return without_rows(numbered, decontamination.find_leaks(by_row(numbered), read_table(spark, folder, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data, secrets included, in its place."""
    return personal_data.redact_documents(docs, personal_data.standard_field())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their shares of the mix."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mix."""
    docs, out_dir = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs

"""The scan backlog: which pending images to scan next, and claiming them.

Candidates rank by pull count (NULL as 0) descending, then name ascending,
which is a total order because names are unique. Claiming n at once equals n
successive claims of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscan.functions import columns as C
from fleetscan.operators.ordering import positions


def claim_order() -> list:
    """Pull count (NULL as 0) descending, then name ascending."""
    return [F.coalesce(F.col("pull_count"), F.lit(0)).desc(), F.col("image_name").asc()]


def backlog_filter(images: DataFrame) -> DataFrame:
    """Images not scanned and exactly ``pending``; NULL in either excludes."""
    return images.where((F.col("is_scanned") == F.lit(False))
                        & (F.col("download_status") == F.lit(C.PENDING)))


def drain_order(images: DataFrame) -> DataFrame:
    """Every candidate with its claim rank and the running sum of pulls."""
    cand = backlog_filter(images).select("image_id", "image_name", "pull_count",
                                         F.coalesce(F.col("pull_count"), F.lit(0)).alias("_w"))
    numbered = positions(cand, claim_order(), weight_col="_w")
    return numbered.select(F.col("position").alias("claim_rank"), "image_id", "image_name",
                           "pull_count", F.col("cumulative").alias("cumulative_pulls"))


def backlog_top(images: DataFrame, n: int = 1) -> DataFrame:
    """The first n candidates: ``rank, image_id, image_name, pull_count``."""
    if n <= 0:
        cand = backlog_filter(images).limit(0)
        return cand.select(F.lit(0).alias("rank"), "image_id", "image_name", "pull_count")
    top = backlog_filter(images).select("image_id", "image_name", "pull_count") \
        .orderBy(*claim_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*claim_order())))
    return ranked.select(F.col("rank").cast("int"), "image_id", "image_name", "pull_count")


def mark_claimed(images: DataFrame, claimed: DataFrame) -> DataFrame:
    """Images with the claimed rows set to ``in_progress``; nothing else changes."""
    hits = claimed.select("image_id", F.lit(True).alias("_claimed"))
    joined = images.join(hits, "image_id", "left")
    return joined.select(*[F.when(F.col("_claimed"), F.lit(C.IN_PROGRESS))
                           .otherwise(F.col(c)).alias(c) if c == "download_status" else F.col(c)
                           for c in images.columns])

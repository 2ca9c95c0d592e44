"""Merging a catalog export into the stored images table.

The merge is an upsert by exact name, written as one set-based
plan: reduce the export to one winning row per name, full-outer-join it with
the stored table on the name, and pick every column with ``when``. Both sides
are shuffled once, on the name; no paging is needed because Spark streams the
join partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscan.functions import columns as C
from fleetscan.operators.ingest import assign_ids
from fleetscan.operators.ordering import positions
from fleetscan.session import checkpoint_root

ATTRIBUTES = ("publisher", "created_at", "updated_at", "short_description", "pull_count")
# Tie order for repeated names: the greatest of these wins, NULL lowest.
WINNER_ORDER = ("updated_at", "pull_count", "created_at", "publisher", "short_description")


def catalog_count(catalog: DataFrame) -> DataFrame:
    """One row: catalog rows with a name (repeats counted)."""
    return catalog.agg(F.count("image_name").alias("rows"))


def catalog_latest(catalog: DataFrame) -> DataFrame:
    """One row per name: the winning row among repeated names.

    ``max`` over a struct compares field by field with NULL lowest, which is
    exactly the tie order, and it is a mergeable aggregate: repeated names are
    combined map-side before the shuffle.
    """
    winner = F.max(F.struct(*WINNER_ORDER)).alias("w")
    return (catalog.where(F.col("image_name").isNotNull())
            .groupBy("image_name").agg(winner)
            .select("image_name", *[F.col(f"w.{c}").alias(c) for c in
                                    ("publisher", "created_at", "updated_at",
                                     "short_description", "pull_count")]))


def catalog_upsert(latest: DataFrame, images: DataFrame) -> DataFrame:
    """The change set: per winning row, insert or update, the stored id, and
    whether any of the five attributes changes (NULL equal only to NULL)."""
    stored = images.select("image_name", "image_id",
                           *[F.col(a).alias(f"_s_{a}") for a in ATTRIBUTES])
    joined = latest.join(stored, "image_name", "left")
    found = F.col("image_id").isNotNull()
    differs = None
    for a in ATTRIBUTES:
        d = C.null_safe_differs(F.col(a), F.col(f"_s_{a}"))
        differs = d if differs is None else differs | d
    return joined.select(
        "image_name",
        F.when(found, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "image_id",
        F.when(found, differs).otherwise(F.lit(True)).alias("changed"))


def catalog_migration(latest: DataFrame, images: DataFrame) -> DataFrame:
    """The whole new images table after merging the winning catalog rows.

    Known names keep id and scan state and take the five attributes from the
    catalog, NULLs included. New names get a fresh hashed id and the default
    scan state (pending, not scanned). Stored images absent from the export are
    unchanged.
    """
    src = latest.select("image_name", *[F.col(a).alias(f"_c_{a}") for a in ATTRIBUTES],
                        F.lit(True).alias("_in_catalog"))
    joined = images.join(src, "image_name", "full_outer")
    in_cat = F.coalesce(F.col("_in_catalog"), F.lit(False))
    stored = F.col("image_id").isNotNull()
    merged = joined.select(
        "image_id", "image_name",
        *[F.when(in_cat, F.col(f"_c_{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
        F.when(stored, F.col("image_size")).alias("image_size"),
        F.when(stored, F.col("is_scanned")).otherwise(F.lit(False)).alias("is_scanned"),
        F.when(stored, F.col("download_status")).otherwise(F.lit(C.PENDING)).alias("download_status"),
        F.when(stored, F.col("last_scanned")).alias("last_scanned"),
    )
    # The merged rows feed both the kept rows and the id assignment for new
    # names; checkpointing them runs the full outer join once instead of once
    # per branch.
    checkpoint_root(merged.sparkSession)
    merged = merged.checkpoint()
    old = merged.where(F.col("image_id").isNotNull())
    new = assign_ids(merged.where(F.col("image_id").isNull()).drop("image_id"), ["image_name"],
                     images.select("image_id"), "image_id", "image")
    return old.unionByName(new.select(*old.columns))


def catalog_positions(catalog: DataFrame) -> DataFrame:
    """Rows of the export that have a name, numbered from 1 in name order.

    Positions come from a distributed ordering, never a single-task window.
    """
    order = [F.col("image_name").asc()] + [F.col(c).asc_nulls_first() for c in WINNER_ORDER]
    return (positions(catalog.where(F.col("image_name").isNotNull()), order)
            .select("position", "image_name", "publisher", "created_at", "updated_at",
                    "short_description", "pull_count"))

"""Catalog migration and scan-backlog jobs over a warehouse folder.

The catalog export is read from ``image_catalog.parquet`` in the folder unless
a path is given. Jobs that change the images table publish a warehouse with the
changed table in ``out_dir`` (default: a fresh folder under the checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.operators import backlog, catalog
from fleetscan.plans.tables import load
from fleetscan.session import new_run_dir
from fleetscan.sources import schemas
from fleetscan.sources.tables import new_part, published_parts, read_parquet, replace_table, write_table


def catalog_scan(spark: SparkSession, warehouse_dir: str, catalog_path: str | None = None) -> DataFrame:
    """The catalog export's six columns, keeping only rows that have a name.

    Repeated rows and names stay; nothing is trimmed or case-folded, so an
    empty or blank name is still a name.
    """
    if catalog_path:
        rows = read_parquet(spark, catalog_path, schemas.CATALOG)
    else:
        (rows,) = load(spark, warehouse_dir, "image_catalog")
    return rows.where(F.col("image_name").isNotNull())


def catalog_count(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Catalog rows eligible for migration."""
    return catalog.catalog_count(catalog_scan(spark, warehouse_dir))


def catalog_latest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One winning catalog row per image name."""
    return catalog.catalog_latest(catalog_scan(spark, warehouse_dir))


def catalog_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The change set of merging the catalog into images."""
    (images,) = load(spark, warehouse_dir, "images")
    return catalog.catalog_upsert(catalog.catalog_latest(catalog_scan(spark, warehouse_dir)),
                                  images)


def catalog_migration(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None,
                      catalog_path: str | None = None) -> DataFrame:
    """Merge the catalog export into images; write and return the new images table."""
    (images,) = load(spark, warehouse_dir, "images")
    latest = catalog.catalog_latest(catalog_scan(spark, warehouse_dir, catalog_path))
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "catalog-migration")
    return replace_table(catalog.catalog_migration(latest, images), warehouse_dir, out, "images")


def number_catalog(spark: SparkSession, warehouse_dir: str, out_dir: str) -> None:
    """Store the catalog export in name order, with positions, in the warehouse ``out_dir``.

    Number it again after the export changes.
    """
    replace_table(catalog.catalog_positions(catalog_scan(spark, warehouse_dir)), warehouse_dir, out_dir, "catalog_pages")


def catalog_page(spark: SparkSession, warehouse_dir: str, offset: int = 0, limit: int = 100_000,
                 out_dir: str | None = None) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of the catalog export in name order, with positions.

    If the export has not been numbered in ``warehouse_dir``, this is done first, in
    ``out_dir`` (default: a fresh folder). Pages of a numbered export are read
    directly: only files that hold the wanted positions are opened.
    """
    if "catalog_pages" not in published_parts(spark, warehouse_dir):
        numbered_dir = out_dir or new_run_dir(spark, "catalog-pages")
        number_catalog(spark, warehouse_dir, numbered_dir)
        warehouse_dir = numbered_dir
    (pages,) = load(spark, warehouse_dir, "catalog_pages")
    return pages.where((F.col("position") > offset) & (F.col("position") <= offset + limit))


def backlog_filter(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Images not yet scanned and still pending."""
    (images,) = load(spark, warehouse_dir, "images")
    return backlog.backlog_filter(images)


def backlog_top(spark: SparkSession, warehouse_dir: str, n: int = 1) -> DataFrame:
    """The next n images a claim would take, without changing anything."""
    (images,) = load(spark, warehouse_dir, "images")
    return backlog.backlog_top(images, n).select("rank", "image_name", "pull_count")


def backlog_claim(spark: SparkSession, warehouse_dir: str, n: int = 1,
                  out_dir: str | None = None) -> DataFrame:
    """Claim the n most-pulled pending images: write the claimed names and the
    images table with them ``in_progress``; return the claimed rows."""
    (images,) = load(spark, warehouse_dir, "images")
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "backlog-claim")
    claimed = write_table(
        backlog.backlog_top(images, n).select(
            "image_id", "image_name", "pull_count", F.col("rank").alias("claim_rank")),
        new_part(out, "claims"))
    replace_table(backlog.mark_claimed(images, claimed), warehouse_dir, out, "images")
    return claimed


def backlog_drain_order(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every pending image in claim order, with cumulative pulls."""
    (images,) = load(spark, warehouse_dir, "images")
    return backlog.drain_order(images)


def warehouse_scan(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The stored images table read with its declared schema."""
    (images,) = load(spark, warehouse_dir, "images")
    return images


def warehouse_write(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the images rows to a new location and return them as read back."""
    (images,) = load(spark, warehouse_dir, "images")
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "warehouse-write")
    return replace_table(images, warehouse_dir, out, "images")


CATALOG_SCAN_SQL = """
SELECT image_name, publisher, created_at, updated_at, short_description, pull_count
FROM image_catalog WHERE image_name IS NOT NULL
"""

CATALOG_COUNT_SQL = "SELECT count(image_name) AS rows FROM image_catalog"

CATALOG_LATEST_SQL = """
SELECT image_name, publisher, created_at, updated_at, short_description, pull_count FROM (
  SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY updated_at DESC NULLS LAST,
         pull_count DESC NULLS LAST, created_at DESC NULLS LAST, publisher DESC NULLS LAST,
         short_description DESC NULLS LAST) AS rn
  FROM image_catalog WHERE image_name IS NOT NULL) WHERE rn = 1
"""

CATALOG_UPSERT_SQL = f"""
WITH l AS ({CATALOG_LATEST_SQL})
SELECT l.image_name, CASE WHEN i.image_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       i.image_id,
       CASE WHEN i.image_id IS NULL THEN true ELSE
         (l.publisher IS DISTINCT FROM i.publisher OR l.created_at IS DISTINCT FROM i.created_at
          OR l.updated_at IS DISTINCT FROM i.updated_at
          OR l.short_description IS DISTINCT FROM i.short_description
          OR l.pull_count IS DISTINCT FROM i.pull_count) END AS changed
FROM l LEFT JOIN images i ON i.image_name = l.image_name
"""

CATALOG_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY image_name, updated_at NULLS FIRST, pull_count NULLS FIRST,
         created_at NULLS FIRST, publisher NULLS FIRST, short_description NULLS FIRST) AS position,
         image_name, publisher, created_at, updated_at, short_description, pull_count
  FROM image_catalog WHERE image_name IS NOT NULL) WHERE position <= 100000
"""

BACKLOG_FILTER_SQL = """
SELECT * FROM images WHERE is_scanned = false AND download_status = 'pending'
"""

BACKLOG_TOP_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY coalesce(pull_count, 0) DESC, image_name)::INTEGER AS rank,
         image_name, pull_count
  FROM images WHERE is_scanned = false AND download_status = 'pending') WHERE rank <= 1
"""

BACKLOG_CLAIM_SQL = """
SELECT * FROM (
  SELECT image_id, image_name, pull_count,
         row_number() OVER (ORDER BY coalesce(pull_count, 0) DESC, image_name)::INTEGER AS claim_rank
  FROM images WHERE is_scanned = false AND download_status = 'pending') WHERE claim_rank <= 1
"""

BACKLOG_DRAIN_ORDER_SQL = """
SELECT row_number() OVER w AS claim_rank, image_id, image_name, pull_count,
       sum(coalesce(pull_count, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cumulative_pulls
FROM images WHERE is_scanned = false AND download_status = 'pending'
WINDOW w AS (ORDER BY coalesce(pull_count, 0) DESC, image_name)
"""

WAREHOUSE_SCAN_SQL = "SELECT * FROM images"

WAREHOUSE_WRITE_SQL = WAREHOUSE_SCAN_SQL

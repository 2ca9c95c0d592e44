"""Stored values survive reading and ordering, and drifted files are refused."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fleetscan.operators import backlog, catalog
from fleetscan.sources import schemas
from fleetscan.plans import catalog as plans
from fleetscan.sources.tables import SchemaMismatchError, new_part, publish, read_parquet, read_tables, replace_table, table_parts
from tests.compare import assert_same

FAR = [datetime.datetime(1, 1, 1), None, datetime.datetime(9999, 12, 31, 23, 59, 59, 999999)]
LARGE = [2**53 + 1, None, 2**53 + 3]


@pytest.mark.parametrize("job,sql", [(plans.backlog_filter, plans.BACKLOG_FILTER_SQL), (plans.warehouse_scan, plans.WAREHOUSE_SCAN_SQL),
                                     (plans.warehouse_write, plans.WAREHOUSE_WRITE_SQL), (plans.catalog_page, plans.CATALOG_PAGE_SQL)])
def test_jobs_equal_their_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), sql, folder)


def test_catalog_positions_keep_values_as_stored(spark):
    rows = [(f"image-{i}", "p", FAR[i], FAR[i], None, LARGE[i]) for i in range(3)]
    page = catalog.catalog_positions(spark.createDataFrame(rows, schemas.CATALOG)).orderBy("position").collect()
    assert [tuple(r)[1:] for r in page] == rows
    assert [r["position"] for r in page] == [1, 2, 3]


def test_drain_order_keeps_large_pull_counts(spark):
    images = spark.createDataFrame([(i, f"image-{i}", LARGE[i], False, "pending") for i in range(3)],
                                   "image_id long, image_name string, pull_count long, is_scanned boolean, download_status string")
    rows = backlog.drain_order(images).orderBy("claim_rank").collect()
    assert [r["pull_count"] for r in rows] == [2**53 + 3, 2**53 + 1, None]
    assert [r["cumulative_pulls"] for r in rows] == [2**53 + 3, 2**54 + 4, 2**54 + 4]


def test_claim_of_many_images_ranks_them_all(spark):
    images = spark.range(120_000).select(
        F.col("id").alias("image_id"), F.format_string("image-%06d", "id").alias("image_name"),
        (F.col("id") % 1000).alias("pull_count"), F.lit(False).alias("is_scanned"), F.lit("pending").alias("download_status"))
    top = backlog.backlog_top(images, 110_000)
    assert top.agg(F.count("rank"), F.countDistinct("rank"), F.max("rank")).first()[:] == (110_000,) * 3


@pytest.mark.parametrize("drifted", [0, 2])
def test_one_drifted_file_is_refused(spark, tmp_path, drifted):
    for i in range(3):
        kind = "int" if i == drifted else "long"
        frame = spark.range(5).select(F.col("id").cast(kind).alias("package_id"), F.lit("a").alias("name"), F.lit("1").alias("version"))
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/packages.parquet")
    with pytest.raises(SchemaMismatchError):
        read_parquet(spark, f"{tmp_path}/packages.parquet", schemas.PACKAGES)


def test_unfinished_write_is_not_read(spark, sf0001, tmp_path):
    out = f"{tmp_path}/warehouse"
    stored = plans.warehouse_write(spark, sf0001, out).count()
    (packages,) = read_tables(spark, out, "packages")
    assert packages.count() == read_tables(spark, sf0001, "packages")[0].count()
    # Two writes that stop before they publish: one with rows, one while it writes the list of tables.
    read_tables(spark, out, "images")[0].limit(3).write.parquet(new_part(out, "images"))
    unfinished = tmp_path / "warehouse" / "versions" / "version=9000000000000000000" / "_temporary" / "0"
    unfinished.mkdir(parents=True)
    (unfinished / "part-0.json").write_text('{"tables": {"images": ["nowhere"]}}')
    assert plans.warehouse_scan(spark, out).count() == stored
    assert plans.backlog_filter(spark, out).count() == plans.backlog_filter(spark, sf0001).count()


def test_versions_replace_and_extend_tables(spark, tmp_path):
    out = str(tmp_path)
    packages = spark.createDataFrame([(1, "a", "1"), (2, "b", None)], schemas.PACKAGES)
    assert replace_table(packages, out, out, "packages").count() == 2
    part = new_part(out, "packages")
    packages.limit(1).write.parquet(part)
    parts = table_parts(spark, out)
    publish(spark, out, parts | {"packages": [*parts["packages"], part]})
    assert read_tables(spark, out, "packages")[0].count() == 3
    assert replace_table(packages.limit(1), out, out, "packages").count() == 1

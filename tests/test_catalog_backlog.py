"""Catalog merge, backlog claims and distributed ordering on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from fleetscan.operators import backlog, catalog
from fleetscan.operators.ordering import positions
from fleetscan.plans import catalog as P
from fleetscan.sources import schemas
from fleetscan.sources.tables import read_tables

T0 = dt.datetime(2024, 1, 1)


def _image(image_id, name, publisher=None, pulls=None, status="pending", scanned=False,
           size=None, last=None):
    return (image_id, name, publisher, T0, T0, "d", pulls, size, scanned, status, last)


def test_catalog_merge_rules(spark):
    images = spark.createDataFrame([
        _image(1, "x", "p", 5, "success", True, 100, T0),
        _image(2, "keep", "k", 1),
    ], schemas.IMAGES)
    cat = spark.createDataFrame([
        ("x", None, T0, T0, "new", 9),
        ("y", "q", T0, T0, "y1", 1),
        ("y", "q", T0, T0 + dt.timedelta(days=1), "y2", 1),
        ("y", "q", T0, T0 + dt.timedelta(days=1), "y2", 1),
        (None, "z", T0, T0, "nameless", 3),
        ("y ", "q", None, None, None, None),
    ], schemas.CATALOG)
    latest = catalog.catalog_latest(cat)
    merged = {r["image_name"]: r for r in catalog.catalog_migration(latest, images).collect()}
    assert set(merged) == {"x", "keep", "y", "y "}
    x = merged["x"]
    assert (x["image_id"], x["publisher"], x["pull_count"], x["download_status"],
            x["image_size"], x["is_scanned"]) == (1, None, 9, "success", 100, True)
    assert merged["keep"]["publisher"] == "k"
    y = merged["y"]
    assert (y["short_description"], y["download_status"], y["is_scanned"], y["image_size"]) == \
        ("y2", "pending", False, None)
    ids = [r["image_id"] for r in merged.values()]
    assert len(set(ids)) == len(ids)
    changes = {r["image_name"]: (r["action"], r["changed"])
               for r in catalog.catalog_upsert(latest, images).collect()}
    assert changes == {"x": ("update", True), "y": ("insert", True), "y ": ("insert", True)}


def test_catalog_migration_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="migrate-")
    first = P.catalog_migration(spark, sf001, out_dir=f"{out}/one")
    names = [r["image_name"] for r in first.select("image_name").collect()]
    assert len(names) == len(set(names))
    cat = catalog.catalog_latest(P.catalog_scan(spark, sf001))
    again = catalog.catalog_upsert(cat, first)
    assert again.where((F.col("action") != "update") | F.col("changed")).count() == 0
    second = catalog.catalog_migration(cat, first)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))


def test_claims_in_order(spark):
    images = spark.createDataFrame([
        _image(1, "m", pulls=None), _image(2, "n", pulls=0), _image(3, "o", pulls=7),
        _image(4, "q", pulls=99, status="in_progress"), _image(5, "r", pulls=50, status=None),
    ], schemas.IMAGES)
    top = [r["image_name"] for r in backlog.backlog_top(images, 2).orderBy("rank").collect()]
    assert top == ["o", "m"]
    claimed = backlog.backlog_top(images, 2)
    after = {r["image_name"]: r["download_status"]
             for r in backlog.mark_claimed(images, claimed).collect()}
    assert after == {"m": "in_progress", "n": "pending", "o": "in_progress",
                     "q": "in_progress", "r": None}
    # Claiming one at a time gives the same images.
    one = backlog.mark_claimed(images, backlog.backlog_top(images, 1))
    two = backlog.mark_claimed(one, backlog.backlog_top(one, 1))
    assert {r["image_name"]: r["download_status"] for r in two.collect()} == after
    drain = backlog.drain_order(images).orderBy("claim_rank").collect()
    assert [(r["image_name"], r["cumulative_pulls"]) for r in drain] == \
        [("o", 7), ("m", 7), ("n", 7)]


def test_drain_order_prefix_matches_claim(spark, sf001):
    out = tempfile.mkdtemp(prefix="claim-")
    claimed = P.backlog_claim(spark, sf001, n=25, out_dir=out).orderBy("claim_rank").collect()
    drain = (P.backlog_drain_order(spark, sf001).where(F.col("claim_rank") <= 25)
             .orderBy("claim_rank").collect())
    assert [r["image_name"] for r in claimed] == [r["image_name"] for r in drain]
    (written,) = read_tables(spark, out, "images")
    assert written.where(F.col("download_status") == "in_progress").count() == \
        spark.read.parquet(f"{sf001}/images.parquet").where(
            F.col("download_status") == "in_progress").count() + 25


def test_positions_across_partitions(spark):
    rows = [(g, v, w) for g in ("a", "b", "c") for v, w in
            zip(range(0, 3000, 3), [i % 7 for i in range(1000)])]
    df = spark.createDataFrame(rows, "g string, v long, w long").repartition(7)
    got = (positions(df, [F.col("v").desc()], group_cols=["g"], weight_col="w")
           .toPandas().sort_values(["g", "position"]))
    want = pd.DataFrame(rows, columns=["g", "v", "w"]).sort_values(["g", "v"],
                                                                   ascending=[True, False])
    want["position"] = want.groupby("g").cumcount() + 1
    want["cumulative"] = want.groupby("g")["w"].cumsum()
    got = got.reset_index(drop=True)
    want = want.reset_index(drop=True)
    assert got[["g", "v", "position", "cumulative"]].equals(
        want[["g", "v", "position", "cumulative"]].astype(got[["g", "v", "position",
                                                               "cumulative"]].dtypes))


def test_catalog_pages_cover_everything_once(spark, sf001):
    total = P.catalog_count(spark, sf001).first()["rows"]
    pages = [P.catalog_page(spark, sf001, offset=o, limit=1000).toPandas()
             for o in range(0, total, 1000)]
    positions_seen = pd.concat(pages).position.tolist()
    assert sorted(positions_seen) == list(range(1, total + 1))

"""Hand-computed statistics: fences, smoothing, histograms, densities, fits, medians."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from fleetscan.operators import stats


def test_iqr_fill_and_smoothing(spark):
    # Weekly values 10, 12, absent, 11, 100, 13.
    vals = spark.createDataFrame([("v", 1, 10.0), ("v", 2, 12.0), ("v", 4, 11.0),
                                  ("v", 5, 100.0), ("v", 6, 13.0)], "s string, w int, x double")
    b = stats.iqr_bounds(vals, ["s"], "x").first()
    assert (b["q1"], b["q3"], b["lower"], b["upper"]) == (11.0, 13.0, 8.0, 16.0)
    kept = {r["w"]: r["x"] for r in stats.iqr_filter(vals, ["s"], "x").collect()}
    grid = spark.range(1, 7).select(F.lit("v").alias("s"), F.col("id").cast("int").alias("w"))
    filled = grid.join(spark.createDataFrame(list(kept.items()), "w int, x double"), "w", "left") \
        .select("s", "w", F.coalesce("x", F.lit(0.0)).alias("x"))
    out = stats.trailing_mean(filled, ["s"], "w", "x", "m").orderBy("w").collect()
    assert [r["x"] for r in out] == [10.0, 12.0, 0.0, 11.0, 0.0, 13.0]
    got = [r["m"] for r in out]
    assert got[0] is None
    assert np.allclose(got[1:], [11.0, 22 / 3, 8.25, 6.6, 46 / 6])


def test_power_law_skips_zero(spark):
    pts = spark.createDataFrame([(1, 3), (2, 12), (4, 48), (5, 0)], "x long, y long")
    fit = stats.power_law_fit(pts, "x", "y").first()
    assert fit["points_used"] == 3
    assert math.isclose(fit["slope"], 2.0) and math.isclose(fit["intercept"], math.log(3))
    flat = spark.createDataFrame([(2, 3), (2, 5)], "x long, y long")
    assert stats.power_law_fit(flat, "x", "y").first()["slope"] is None


def test_histogram_edges_and_degenerate_range(spark):
    vals = spark.createDataFrame([("g", 0.0), ("g", 5.0), ("g", 10.0)], "c string, v double")
    h = {r["bin"]: r["count"] for r in stats.histogram(vals, ["c"], "v", bins=2).collect()}
    assert h == {1: 1, 2: 2}
    one = spark.createDataFrame([("g", 3.0), ("g", 3.0)], "c string, v double")
    h = stats.histogram(one, ["c"], "v", bins=50).where("count > 0").collect()
    assert [(r["bin"], r["count"], r["lo"], r["hi"]) for r in h] == [(26, 2, 3.0, 3.02)]


def test_log_histogram_density(spark):
    vals = spark.createDataFrame([("all", math.log10(p)) for p in (1, 10, 100, 100)],
                                 "c string, y double")
    h = stats.histogram(vals, ["c"], "y", bins=2).orderBy("bin").collect()
    dens = [r["count"] / (r["n"] * r["width"]) for r in h]
    assert dens == [0.25, 0.75]
    assert math.isclose(sum(d * h[0]["width"] for d in dens), 1.0)


def test_exact_median_and_kde(spark):
    vals = spark.createDataFrame([("a", v) for v in (1, 2, 4, 10)] + [("b", 7)],
                                 "c string, v long")
    q = {(r["c"], r["p"]): r["quantile"]
         for r in stats.exact_quantiles(vals, ["c"], "v", [0.5, 0.25]).collect()}
    assert q[("a", 0.5)] == 3.0 and q[("b", 0.5)] == 7.0 and q[("a", 0.25)] == 1.75
    xs = np.array([1.0, 2.0, 4.0, 10.0])
    kde = stats.gaussian_kde(vals.where("c = 'a'"), ["c"], "v", points=5).orderBy("grid_index")
    h = xs.std(ddof=1) * len(xs) ** -0.2
    grid = np.linspace(1, 10, 5)
    want = [np.exp(-0.5 * ((g - xs) / h) ** 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
            for g in grid]
    assert np.allclose([r["density"] for r in kde.collect()], want)
    assert stats.gaussian_kde(vals.where("c = 'b'"), ["c"], "v").count() == 0


def test_one_repeated_value_over_several_partitions(spark):
    """Rounding in the spread or the bin number must not show."""
    from fleetscan.operators import stats
    from pyspark.sql import functions as F
    for pulls in (26, 32):
        values = spark.range(1001).repartition(7).select(F.lit("all").alias("c"), F.log10(F.lit(float(pulls))).alias("y"))
        assert stats.gaussian_kde(values, ["c"], "y").count() == 0
        full = stats.histogram(values, ["c"], "y").where("count > 0").collect()
        assert [(r["bin"], r["count"]) for r in full] == [(26, 1001)]

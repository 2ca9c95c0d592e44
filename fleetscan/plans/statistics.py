"""Distribution jobs: creation-time histogram and density, pull-count cohorts,
the publisher power law.

Times are measured in microseconds since 1970 (zone-free); pull counts in
log10 space for the log-scaled views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.functions.columns import epoch_micros, from_epoch_micros
from fleetscan.operators import reports, stats
from fleetscan.plans.tables import load
from fleetscan.session import checkpoint_root

HALF_DAY_MICROS = 12 * 3600 * 1_000_000
BINS = 50
GRID_POINTS = 200
COHORTS = ("all", "scanned")


def _creation_values(images: DataFrame) -> DataFrame:
    return (images.where(F.col("is_scanned") & F.col("created_at").isNotNull())
            .select(F.lit(0).alias("_g"), epoch_micros("created_at").cast("double").alias("x")))


def _step_time(start: str, end: str, step, steps: int):
    """Time at ``step`` of ``steps`` even steps, in whole microseconds: doubles can be off by one."""
    return from_epoch_micros(F.col(start) + F.call_function(
        "div", (F.col(end) - F.col(start)) * step, F.lit(steps)))


def creation_histogram(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Scanned images' creation times in 50 equal-width bins.

    If all times are equal, the bins span a day around them.
    """
    (images,) = load(spark, warehouse_dir, "images")
    times = _creation_values(images).select(F.col("x").cast("bigint").alias("x"))
    half = F.when(F.min("x") == F.max("x"), F.lit(HALF_DAY_MICROS)).otherwise(F.lit(0))
    span = times.agg((F.min("x") - half).alias("lo"), (F.max("x") + half).alias("hi")).where("lo IS NOT NULL")
    number = F.expr(f"least((x - lo) * {BINS} div (hi - lo) + 1, {BINS})").cast("int")
    counted = times.crossJoin(F.broadcast(span)).groupBy(number.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = span.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(BINS))).alias("bin"))
    return spine.join(counted, "bin", "left").select(
        "bin", _step_time("lo", "hi", F.col("bin") - 1, BINS).alias("lower"),
        _step_time("lo", "hi", F.col("bin"), BINS).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def creation_kde(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Gaussian density of creation times, scaled to the 50-bin histogram's counts."""
    (images,) = load(spark, warehouse_dir, "images")
    values = _creation_values(images)
    kde = stats.gaussian_kde(values, ["_g"], "x", GRID_POINTS)
    span = values.groupBy("_g").agg(F.min("x").cast("bigint").alias("lo"), F.max("x").cast("bigint").alias("hi"))
    return (kde.join(F.broadcast(span), "_g")
            .select("grid_index", _step_time("lo", "hi", F.col("grid_index"), GRID_POINTS - 1).alias("x"),
                    (F.col("density") * F.col("n") * (F.col("hi") - F.col("lo")) / BINS).alias("value")))


def _cohorts(images: DataFrame, positive_only: bool) -> DataFrame:
    """One row per image and cohort: every known pull count is in 'all', scanned
    ones also in 'scanned'."""
    keep = F.col("pull_count") > 0 if positive_only else F.col("pull_count").isNotNull()
    labels = F.when(F.col("is_scanned"), F.array(F.lit(COHORTS[0]), F.lit(COHORTS[1]))) \
        .otherwise(F.array(F.lit(COHORTS[0])))
    return images.where(keep).select(F.explode(labels).alias("cohort"), "pull_count")


def _cohort_spine(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in COHORTS], "cohort string")


def pull_count_stats(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count, mean, exact median and max of known pull counts per cohort."""
    (images,) = load(spark, warehouse_dir, "images")
    values = _cohorts(images, positive_only=False)
    agg = values.groupBy("cohort").agg(F.count("pull_count").alias("images"),
                                       F.avg("pull_count").alias("mean"),
                                       F.max("pull_count").alias("max"))
    median = (stats.exact_quantiles(values, ["cohort"], "pull_count", [0.5])
              .select("cohort", F.col("quantile").alias("median")))
    return (_cohort_spine(spark).join(agg, "cohort", "left").join(median, "cohort", "left")
            .select("cohort", F.coalesce(F.col("images"), F.lit(0)).cast("bigint").alias("images"),
                    "mean", "median", "max"))


def pull_count_median_approx(spark: SparkSession, warehouse_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median per cohort (Greenwald-Khanna, rank error 1/accuracy).

    The sketch is a mergeable aggregate of fixed size, so a fleet of any size
    costs one pass and no shuffle of values.
    """
    (images,) = load(spark, warehouse_dir, "images")
    values = _cohorts(images, positive_only=False)
    agg = values.groupBy("cohort").agg(
        F.count("pull_count").alias("images"),
        F.percentile_approx("pull_count", 0.5, accuracy).alias("approx_median"))
    return (_cohort_spine(spark).join(agg, "cohort", "left")
            .select("cohort", F.coalesce(F.col("images"), F.lit(0)).cast("bigint").alias("images"),
                    F.col("approx_median").cast("bigint")))


def _log_values(images: DataFrame) -> DataFrame:
    return _cohorts(images, positive_only=True).select(
        "cohort", F.log10(F.col("pull_count").cast("double")).alias("y"))


def pull_count_log_histogram(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Density histogram of log10 pull counts, 50 bins per cohort, own edges."""
    (images,) = load(spark, warehouse_dir, "images")
    hist = stats.histogram(_log_values(images), ["cohort"], "y", BINS, 0.5)
    return hist.select("cohort", "bin", F.pow(F.lit(10.0), F.col("lo")).alias("lower"),
                       F.pow(F.lit(10.0), F.col("hi")).alias("upper"), "count",
                       (F.col("count") / (F.col("n") * F.col("width"))).alias("density"))


def pull_count_log_kde(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Gaussian density of log10 pull counts per cohort, 200 grid points."""
    (images,) = load(spark, warehouse_dir, "images")
    kde = stats.gaussian_kde(_log_values(images), ["cohort"], "y", GRID_POINTS)
    return kde.select("cohort", "grid_index", F.pow(F.lit(10.0), F.col("g")).alias("x"), "density")


def publisher_power_law(spark: SparkSession, warehouse_dir: str, k: int = 50) -> DataFrame:
    """Least-squares power law of findings against images over the top publishers."""
    images, findings = load(spark, warehouse_dir, "images", "image_vulnerabilities")
    return power_law(reports.publisher_exposure(images, findings, k))


def power_law(exposure: DataFrame) -> DataFrame:
    """Least-squares power law of ``total_vulnerabilities`` against ``image_count``."""
    fit = stats.power_law_fit(exposure, "image_count", "total_vulnerabilities")
    return fit.select(F.col("points_used").alias("publishers_used"), "slope", "intercept")


def publisher_exposure_fit(spark: SparkSession, warehouse_dir: str, k: int = 50) -> DataFrame:
    """Top publishers with the power law's predicted findings."""
    images, findings = load(spark, warehouse_dir, "images", "image_vulnerabilities")
    checkpoint_root(spark)
    top = reports.publisher_exposure(images, findings, k).checkpoint()
    fit = stats.power_law_fit(top, "image_count", "total_vulnerabilities")
    fitted = F.exp(F.col("intercept")) * F.pow(F.col("image_count").cast("double"), F.col("slope"))
    return (top.crossJoin(F.broadcast(fit))
            .select("publisher", "image_count", "total_vulnerabilities",
                    fitted.alias("fitted_vulnerabilities")))


_CREATION = """
WITH v AS (SELECT epoch_us(created_at)::DOUBLE AS x FROM images WHERE is_scanned AND created_at IS NOT NULL),
s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n, stddev_samp(x) AS sd FROM v),
b AS (SELECT CASE WHEN mx = mn THEN mn - 43200000000 ELSE mn END AS lo,
             CASE WHEN mx = mn THEN mx + 43200000000 ELSE mx END AS hi, n, mn, mx, sd FROM s WHERE n > 0)
"""

CREATION_HISTOGRAM_SQL = _CREATION + """
, c AS (SELECT least(floor((x - lo) * 50 / (hi - lo)) + 1, 50)::INTEGER AS bin, count(*) AS cnt
        FROM v, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, make_timestamp(lo::BIGINT + (hi - lo)::BIGINT * (g.bin - 1) // 50) AS lower,
       make_timestamp(lo::BIGINT + (hi - lo)::BIGINT * g.bin // 50) AS upper,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM b CROSS JOIN range(1, 51) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

CREATION_KDE_SQL = _CREATION + """
, p AS (SELECT n, mn, mx, (mx - mn) / 199 AS step, sd * pow(n::DOUBLE, -0.2) AS h, (mx - mn) / 50 AS w
        FROM b WHERE n >= 2 AND sd > 0),
g AS (SELECT j.grid_index, mn + j.grid_index * step AS gx, mn::BIGINT + (mx - mn)::BIGINT * j.grid_index // 199 AS micros, n, h, w FROM p CROSS JOIN range(0, 200) j(grid_index)),
k AS (SELECT g.grid_index, g.gx, g.micros, g.n, g.h, g.w, sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h))) AS s
      FROM g CROSS JOIN v GROUP BY ALL)
SELECT grid_index::INTEGER AS grid_index, make_timestamp(micros) AS x,
       s / (n * h * sqrt(2 * pi())) * n * w AS value
FROM k
"""

PULL_COUNT_STATS_SQL = """
SELECT 'all' AS cohort, count(pull_count) AS images, avg(pull_count) AS mean,
       quantile_cont(pull_count, 0.5)::DOUBLE AS median, max(pull_count) AS max
FROM images WHERE pull_count IS NOT NULL
UNION ALL
SELECT 'scanned', count(pull_count), avg(pull_count), quantile_cont(pull_count, 0.5)::DOUBLE, max(pull_count)
FROM images WHERE pull_count IS NOT NULL AND is_scanned
"""

_LOG = """
WITH v AS (SELECT 'all' AS cohort, log10(pull_count::DOUBLE) AS y FROM images WHERE pull_count > 0
           UNION ALL
           SELECT 'scanned', log10(pull_count::DOUBLE) FROM images WHERE pull_count > 0 AND is_scanned),
s AS (SELECT cohort, min(y) AS a, max(y) AS b, count(*) AS n, stddev_samp(y) AS sd FROM v GROUP BY cohort),
e AS (SELECT cohort, CASE WHEN b = a THEN a - 0.5 ELSE a END AS lo,
             CASE WHEN b = a THEN b + 0.5 ELSE b END AS hi, n, a, b, sd FROM s)
"""

PULL_COUNT_LOG_HISTOGRAM_SQL = _LOG + """
, c AS (SELECT v.cohort, least(floor((y - lo) * 50 / (hi - lo)) + 1, 50)::INTEGER AS bin, count(*) AS cnt
        FROM v JOIN e ON e.cohort = v.cohort GROUP BY 1, 2)
SELECT e.cohort, g.bin::INTEGER AS bin, pow(10.0, lo + (g.bin - 1) * ((hi - lo) / 50)) AS lower,
       pow(10.0, lo + g.bin * ((hi - lo) / 50)) AS upper, coalesce(c.cnt, 0)::BIGINT AS count,
       coalesce(c.cnt, 0) / (n * ((hi - lo) / 50)) AS density
FROM e CROSS JOIN range(1, 51) g(bin) LEFT JOIN c ON c.cohort = e.cohort AND c.bin = g.bin
"""

PULL_COUNT_LOG_KDE_SQL = _LOG + """
, p AS (SELECT cohort, n, a, (b - a) / 199 AS step, sd * pow(n::DOUBLE, -0.2) AS h FROM e
        WHERE n >= 2 AND sd > 0),
g AS (SELECT cohort, j.grid_index, a + j.grid_index * step AS gy, n, h FROM p CROSS JOIN range(0, 200) j(grid_index)),
k AS (SELECT g.cohort, g.grid_index, g.gy, g.n, g.h,
             sum(exp(-0.5 * ((g.gy - v.y) / g.h) * ((g.gy - v.y) / g.h))) AS s
      FROM g JOIN v ON v.cohort = g.cohort GROUP BY ALL)
SELECT cohort, grid_index::INTEGER AS grid_index, pow(10.0, gy) AS x, s / (n * h * sqrt(2 * pi())) AS density
FROM k
"""

_FIT = """
WITH f AS (SELECT image_id, count(*) AS n FROM image_vulnerabilities GROUP BY image_id),
p AS (SELECT i.publisher, count(DISTINCT i.image_id) AS image_count,
             coalesce(sum(f.n), 0)::BIGINT AS total_vulnerabilities
      FROM images i LEFT JOIN f ON f.image_id = i.image_id GROUP BY i.publisher),
r AS (SELECT *, row_number() OVER (ORDER BY total_vulnerabilities DESC, publisher NULLS LAST) AS rank FROM p),
top AS (SELECT * FROM r WHERE rank <= 50),
fit AS (SELECT count(*) AS publishers_used,
               CASE WHEN count(*) >= 2 AND var_pop(ln(image_count)) > 0
                    THEN regr_slope(ln(total_vulnerabilities), ln(image_count)) END AS slope,
               CASE WHEN count(*) >= 2 AND var_pop(ln(image_count)) > 0
                    THEN regr_intercept(ln(total_vulnerabilities), ln(image_count)) END AS intercept
        FROM top WHERE total_vulnerabilities > 0)
"""

PUBLISHER_POWER_LAW_SQL = _FIT + "SELECT publishers_used, slope, intercept FROM fit"

PUBLISHER_EXPOSURE_FIT_SQL = _FIT + """
SELECT publisher, image_count, total_vulnerabilities,
       exp(intercept) * pow(image_count::DOUBLE, slope) AS fitted_vulnerabilities
FROM top, fit
"""

"""Weekly vulnerability-trend jobs over a warehouse folder.

Nothing is collected to the driver between steps: the top names flow into
the weekly counts as a broadcast k-row frame, not as a Python list. The two
small intermediates that several steps read -- the k names and the weekly
prevalence (weeks x k rows) -- are checkpointed once, so the findings table is
aggregated twice per job instead of once per consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscan.operators import stats, trends
from fleetscan.plans.tables import load
from fleetscan.session import checkpoint_root


def _inputs(spark: SparkSession, warehouse_dir: str, k: int = 5):
    """The three tables and the top-k names, computed once and checkpointed.

    The name list is read by several later steps; checkpointing its k rows
    keeps each of them from re-aggregating the findings table.
    """
    findings, vulns, images = load(spark, warehouse_dir, "image_vulnerabilities",
                                   "vulnerabilities", "images")
    checkpoint_root(spark)
    top = trends.top_names(findings, vulns, k).checkpoint()
    return findings, vulns, images, top


def _prevalence(spark: SparkSession, warehouse_dir: str, k: int = 5):
    """Weekly prevalence (at most weeks x k rows), computed once and checkpointed,
    so the outlier, grid and smoothing steps never go back to the big tables."""
    _, _, _, top = _inputs(spark, warehouse_dir, k)
    return prevalence_of(spark, warehouse_dir, top).checkpoint(), top


def prevalence_of(spark: SparkSession, warehouse_dir: str, top: DataFrame) -> DataFrame:
    """Weekly percentage of scanned images affected by each of the ``top`` vulnerabilities."""
    findings, vulns, images = load(spark, warehouse_dir, "image_vulnerabilities", "vulnerabilities", "images")
    affected = trends.weekly_affected_images(findings, vulns, images, top)
    return trends.weekly_prevalence(trends.weekly_scanned_images(images), affected)


def top_vulnerability_findings(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Findings of the five vulnerabilities in the most distinct images."""
    findings, vulns, _, top = _inputs(spark, warehouse_dir)
    return trends.top_vulnerability_findings(findings, vulns, top).drop("vulnerability_name")


def weekly_scanned_images(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Scanned images per creation week."""
    (images,) = load(spark, warehouse_dir, "images")
    return trends.weekly_scanned_images(images)


def weekly_affected_images(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Images affected by each top-five vulnerability per creation week."""
    findings, vulns, images, top = _inputs(spark, warehouse_dir)
    return trends.weekly_affected_images(findings, vulns, images, top)


def weekly_prevalence(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Weekly percentage of scanned images affected by each top-five vulnerability."""
    prevalence, _ = _prevalence(spark, warehouse_dir)
    return prevalence


def prevalence_pivot(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Weekly prevalence with one column per top vulnerability, by rank."""
    prevalence, top = _prevalence(spark, warehouse_dir)
    return trends.prevalence_pivot(prevalence, top)


def iqr_bounds(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Quartiles and 1.5 IQR fences of each top vulnerability's weekly values."""
    prevalence, _ = _prevalence(spark, warehouse_dir)
    return stats.iqr_bounds(trends.prevalence_values(prevalence), trends.SERIES, "percentage")


def iqr_outlier_filter(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Weekly values inside their series' fences."""
    prevalence, _ = _prevalence(spark, warehouse_dir)
    kept = stats.iqr_filter(trends.prevalence_values(prevalence), trends.SERIES, "percentage")
    return kept.select("week", "vulnerability_name", "percentage")


def series_zero_fill(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Dense week x vulnerability grid after outlier removal, gaps as 0."""
    prevalence, top = _prevalence(spark, warehouse_dir)
    return trends.series_zero_fill(prevalence, top)


def rolling_mean(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Trailing 52-row mean of the raw weekly values."""
    prevalence, top = _prevalence(spark, warehouse_dir)
    return trends.rolling_mean(prevalence, top)


def vulnerability_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Smoothed weekly prevalence of the five most widespread vulnerabilities."""
    prevalence, top = _prevalence(spark, warehouse_dir)
    return trends.vulnerability_trend(prevalence, top)


_WEEK = "date_trunc('week', created_at)::DATE"

PREVALENCE_CTES = f"""
WITH c AS (SELECT v.vulnerability_name, count(DISTINCT f.image_id) AS image_count
           FROM image_vulnerabilities f JOIN vulnerabilities v ON v.vulnerability_id = f.vulnerability_id
           GROUP BY v.vulnerability_name),
top AS (SELECT vulnerability_name, rank FROM (
          SELECT vulnerability_name,
                 row_number() OVER (ORDER BY image_count DESC, vulnerability_name NULLS LAST) AS rank
          FROM c) WHERE rank <= 5),
scanned AS (SELECT {_WEEK} AS week, count(DISTINCT image_id) AS total_images
            FROM images WHERE is_scanned GROUP BY 1),
affected AS (SELECT date_trunc('week', i.created_at)::DATE AS week, v.vulnerability_name,
                    count(DISTINCT f.image_id) AS affected_images
             FROM image_vulnerabilities f JOIN vulnerabilities v ON v.vulnerability_id = f.vulnerability_id
             JOIN images i ON i.image_id = f.image_id
             WHERE v.vulnerability_name IN (SELECT vulnerability_name FROM top) GROUP BY 1, 2),
prevalence AS (SELECT s.week, a.vulnerability_name,
                      CASE WHEN a.vulnerability_name IS NULL THEN 0.0::DOUBLE
                           ELSE 100.0::DOUBLE * a.affected_images / s.total_images END AS percentage
               FROM scanned s LEFT JOIN affected a ON a.week = s.week),
vals AS (SELECT * FROM prevalence WHERE week IS NOT NULL AND vulnerability_name IS NOT NULL),
bounds AS (SELECT vulnerability_name, count(*) AS weeks,
                  quantile_cont(percentage, 0.25) AS q1, quantile_cont(percentage, 0.75) AS q3
           FROM vals GROUP BY 1),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM bounds),
kept AS (SELECT v.week, v.vulnerability_name, v.percentage FROM vals v JOIN fences b
         ON b.vulnerability_name = v.vulnerability_name
         WHERE v.percentage BETWEEN b.lower AND b.upper),
grid AS (SELECT w.week, t.vulnerability_name FROM (SELECT DISTINCT week FROM prevalence
         WHERE week IS NOT NULL) w CROSS JOIN top t)
"""

TOP_VULNERABILITY_FINDINGS_SQL = PREVALENCE_CTES + """
SELECT f.image_id, f.vulnerability_id, f.package_id, f.fix_state FROM image_vulnerabilities f
JOIN vulnerabilities v ON v.vulnerability_id = f.vulnerability_id
WHERE v.vulnerability_name IN (SELECT vulnerability_name FROM top)
"""

WEEKLY_SCANNED_IMAGES_SQL = PREVALENCE_CTES + "SELECT week, total_images FROM scanned"

WEEKLY_AFFECTED_IMAGES_SQL = PREVALENCE_CTES + \
    "SELECT week, vulnerability_name, affected_images FROM affected"

WEEKLY_PREVALENCE_SQL = PREVALENCE_CTES + "SELECT week, vulnerability_name, percentage FROM prevalence"

PREVALENCE_PIVOT_SQL = PREVALENCE_CTES + """
SELECT p.week, max(CASE WHEN t.rank = 1 THEN p.percentage END) AS v1,
       max(CASE WHEN t.rank = 2 THEN p.percentage END) AS v2,
       max(CASE WHEN t.rank = 3 THEN p.percentage END) AS v3,
       max(CASE WHEN t.rank = 4 THEN p.percentage END) AS v4,
       max(CASE WHEN t.rank = 5 THEN p.percentage END) AS v5
FROM prevalence p LEFT JOIN top t ON t.vulnerability_name = p.vulnerability_name
WHERE p.week IS NOT NULL GROUP BY p.week
"""

IQR_BOUNDS_SQL = PREVALENCE_CTES + \
    "SELECT vulnerability_name, weeks, q1, q3, lower, upper FROM fences"

IQR_OUTLIER_FILTER_SQL = PREVALENCE_CTES + "SELECT week, vulnerability_name, percentage FROM kept"

SERIES_ZERO_FILL_SQL = PREVALENCE_CTES + """
SELECT g.week, g.vulnerability_name, coalesce(k.percentage, 0.0::DOUBLE) AS percentage
FROM grid g LEFT JOIN kept k ON k.week = g.week AND k.vulnerability_name = g.vulnerability_name
"""

ROLLING_MEAN_SQL = PREVALENCE_CTES + """
, raw AS (SELECT g.week, g.vulnerability_name, coalesce(v.percentage, 0.0::DOUBLE) AS percentage
          FROM grid g LEFT JOIN vals v ON v.week = g.week AND v.vulnerability_name = g.vulnerability_name)
SELECT week, vulnerability_name,
       CASE WHEN count(percentage) OVER w >= 2 THEN avg(percentage) OVER w END AS rolling_percentage
FROM raw WINDOW w AS (PARTITION BY vulnerability_name ORDER BY week
                      ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
"""

VULNERABILITY_TREND_SQL = PREVALENCE_CTES + """
, filled AS (SELECT g.week, g.vulnerability_name, coalesce(k.percentage, 0.0::DOUBLE) AS percentage
             FROM grid g LEFT JOIN kept k ON k.week = g.week AND k.vulnerability_name = g.vulnerability_name)
SELECT week, vulnerability_name,
       CASE WHEN count(percentage) OVER w >= 2 THEN avg(percentage) OVER w END AS smoothed_percentage
FROM filled WINDOW w AS (PARTITION BY vulnerability_name ORDER BY week
                         ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
"""

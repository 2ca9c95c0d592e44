"""Weekly prevalence of the most widespread vulnerabilities and its smoothing.

Weeks are by image creation time (Monday start). The chain is:
top names -> weekly numerator and denominator -> weekly percentage ->
IQR outlier removal -> zero-filled week x name grid -> trailing 52-row mean.

Only the first two steps touch the big tables; they reduce the findings to
(week, name) counts. Everything after works on at most (weeks x k) rows, and
the top-k name list (k rows) is the only thing broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscan.functions.columns import week_start
from fleetscan.operators import stats
from fleetscan.operators.reports import top_vulnerabilities_by_images

SERIES = ["vulnerability_name"]


def top_names(findings: DataFrame, vulns: DataFrame, k: int = 5) -> DataFrame:
    """``rank, vulnerability_name`` of the k names in the most distinct images."""
    return top_vulnerabilities_by_images(findings, vulns, k).select("rank", "vulnerability_name")


def top_vulnerability_findings(findings: DataFrame, vulns: DataFrame,
                               top: DataFrame) -> DataFrame:
    """Findings whose vulnerability carries one of the ``top`` names.

    The names are first turned into their few vulnerability ids (a semi join
    of the dimension against the broadcast k-row list), and only then is the
    fact filtered by those ids, so the fact never joins the whole dimension.
    """
    ids = (vulns.select("vulnerability_id", "vulnerability_name")
           .join(F.broadcast(top.select("vulnerability_name")), "vulnerability_name", "left_semi"))
    kept = findings.join(F.broadcast(ids), "vulnerability_id")
    return kept.select("image_id", "vulnerability_id", "package_id", "fix_state",
                       "vulnerability_name")


def weekly_scanned_images(images: DataFrame) -> DataFrame:
    """Scanned images per creation week, NULL week included.

    Image ids are unique in the images table, so counting rows counts
    distinct images and needs no second aggregation level.
    """
    return (images.where(F.col("is_scanned"))
            .groupBy(week_start("created_at").alias("week"))
            .agg(F.count("image_id").alias("total_images")))


def weekly_affected_images(findings: DataFrame, vulns: DataFrame, images: DataFrame,
                           top: DataFrame) -> DataFrame:
    """Distinct images per (creation week, top name), any scan state."""
    hits = top_vulnerability_findings(findings, vulns, top).select("image_id", "vulnerability_name")
    dated = hits.join(images.select("image_id", week_start("created_at").alias("week")), "image_id")
    return (dated.groupBy("week", "vulnerability_name")
            .agg(F.count_distinct("image_id").alias("affected_images")))


def weekly_prevalence(scanned: DataFrame, affected: DataFrame) -> DataFrame:
    """Percentage of each week's scanned images affected by each top name.

    A week without any of the names gives one row (week, NULL, 0); affected
    counts only pair with the same non-NULL week.
    """
    a = affected.where(F.col("week").isNotNull())
    joined = scanned.join(a, "week", "left")
    pct = (F.when(F.col("vulnerability_name").isNotNull(),
                  F.try_divide(F.col("affected_images") * F.lit(100.0), F.col("total_images")))
           .otherwise(F.lit(0.0)))
    return joined.select("week", "vulnerability_name", pct.alias("percentage"))


def prevalence_values(prevalence: DataFrame) -> DataFrame:
    """The present values: dated weeks with a name."""
    return prevalence.where(F.col("week").isNotNull() & F.col("vulnerability_name").isNotNull())


def prevalence_pivot(prevalence: DataFrame, top: DataFrame, k: int = 5) -> DataFrame:
    """One row per dated week, columns v1..vk by name rank (NULL when absent)."""
    dated = prevalence.where(F.col("week").isNotNull())
    ranked = dated.join(F.broadcast(top.select("rank", "vulnerability_name")),
                        "vulnerability_name", "left")
    cols = [F.max(F.when(F.col("rank") == i, F.col("percentage"))).alias(f"v{i}")
            for i in range(1, k + 1)]
    return ranked.groupBy("week").agg(*cols)


def week_name_grid(prevalence: DataFrame, top: DataFrame) -> DataFrame:
    """Every dated week times every top name (k names, broadcast)."""
    weeks = prevalence.where(F.col("week").isNotNull()).select("week").distinct()
    return weeks.crossJoin(F.broadcast(top.select("vulnerability_name")))


def series_zero_fill(prevalence: DataFrame, top: DataFrame) -> DataFrame:
    """The grid holding the in-fence values, absent and removed cells as 0."""
    kept = stats.iqr_filter(prevalence_values(prevalence), SERIES, "percentage")
    return (week_name_grid(prevalence, top).join(kept, ["week", "vulnerability_name"], "left")
            .select("week", "vulnerability_name",
                    F.coalesce(F.col("percentage"), F.lit(0.0)).alias("percentage")))


def rolling_mean(prevalence: DataFrame, top: DataFrame, window: int = 52,
                 min_periods: int = 2) -> DataFrame:
    """Trailing mean of the raw weekly values (absent as 0, outliers kept)."""
    raw = (week_name_grid(prevalence, top)
           .join(prevalence_values(prevalence), ["week", "vulnerability_name"], "left")
           .select("week", "vulnerability_name",
                   F.coalesce(F.col("percentage"), F.lit(0.0)).alias("percentage")))
    out = stats.trailing_mean(raw, SERIES, "week", "percentage", "rolling_percentage",
                              window, min_periods)
    return out.select("week", "vulnerability_name", "rolling_percentage")


def vulnerability_trend(prevalence: DataFrame, top: DataFrame, window: int = 52,
                        min_periods: int = 2) -> DataFrame:
    """Trailing mean of the zero-filled, outlier-free weekly values."""
    filled = series_zero_fill(prevalence, top)
    out = stats.trailing_mean(filled, SERIES, "week", "percentage", "smoothed_percentage",
                              window, min_periods)
    return out.select("week", "vulnerability_name", "smoothed_percentage")

"""What repeated scans of the same images tell: drift, life of findings, exposure over time.

A scan is one ``(image_id, timestamp)`` of the scan history. Repeated rows of
the history or of the findings seen in its scans change no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscan.functions import columns as C
from fleetscan.operators.stats import exact_quantiles

SCAN = ["image_id", "timestamp"]
FINDING = ["image_id", "vulnerability_id", "package_id"]
COUNTS = ("total_vulnerabilities", *C.BUCKET_COLUMNS)
_MICROS_PER_DAY = 86_400_000_000


def rescan_drift(history: DataFrame) -> DataFrame:
    """Change of each count from an image's previous scan to this one."""
    scans = Window.partitionBy("image_id").orderBy("timestamp")
    before = F.lag(F.struct("timestamp", *COUNTS)).over(scans)
    changes = [(F.col(c) - F.col(f"_before.{c}")).alias(f"{c.split('_')[0]}_change") for c in COUNTS]
    return (history.dropDuplicates(SCAN).withColumn("_before", before)
            .where(F.col("_before").isNotNull())
            .select("image_id", F.col("_before.timestamp").alias("previous_timestamp"), "timestamp", *changes))


def finding_lifecycle(history: DataFrame, scan_findings: DataFrame) -> DataFrame:
    """When each finding was first and last seen, when it was resolved, and how often it came back.

    Scans are numbered per image, so a gap between the numbers of two scans
    with a finding means that it was gone in between. Repeated rows share a
    number and need no shuffle of their own to be dropped.
    """
    order = Window.partitionBy("image_id").orderBy("timestamp")
    scans = history.select(*SCAN).distinct().select(
        *SCAN, F.row_number().over(order).alias("_scan"), F.lead("timestamp").over(order).alias("_next"))
    step = F.col("_scan") - F.lag("_scan").over(Window.partitionBy(*FINDING).orderBy("_scan"))
    seen = scan_findings.join(scans, SCAN).withColumn("_step", step)
    return seen.groupBy(*FINDING).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_if(F.col("_step").isNull() | (F.col("_step") > 0)).alias("scans_seen"),
        F.max_by("_next", "_scan").alias("resolved_at"),
        F.count_if(F.col("_step") > 1).alias("reopened"),
        F.max_by("fix_state", "_scan").alias("fix_state"))


def remediation_report(lifecycle: DataFrame, vulns: DataFrame) -> DataFrame:
    """Open, resolved and reopened findings per stored severity, and the median days to resolve."""
    took = C.epoch_micros("resolved_at") - C.epoch_micros("first_seen")
    # Grouping keys of the exact median can't be NULL: a mark tells NULL from every text.
    key = F.coalesce(F.concat(F.lit("="), F.col("severity")), F.lit(""))
    followed = (lifecycle.join(vulns.select("vulnerability_id", "severity"), "vulnerability_id", "left")
                .select("severity", "resolved_at", "reopened", key.alias("_key"), took.alias("_took")))
    counts = followed.groupBy("_key", "severity").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("resolved_at").isNull()).alias("open"),
        F.count_if(F.col("resolved_at").isNotNull()).alias("resolved"),
        F.count_if(F.col("reopened") > 0).alias("reopened"))
    medians = exact_quantiles(followed, ["_key"], "_took", [0.5])
    return counts.join(medians, "_key", "left").select(
        "severity", "findings", "open", "resolved", "reopened",
        (F.col("quantile") / _MICROS_PER_DAY).alias("median_days"))


def exposure_timeline(history: DataFrame) -> DataFrame:
    """Fleet-wide counts per week, each image with its latest scan so far.

    Images are not repeated for the weeks in which they stay unchanged: each
    scanned week adds its difference to the image's previous one, and running
    sums over the calendar's few weeks give the totals.
    """
    weekly = (history.dropDuplicates(SCAN).groupBy("image_id", C.week_start("timestamp").alias("week"))
              .agg(F.count(F.lit(1)).alias("scans"), F.max_by(F.struct(*COUNTS), "timestamp").alias("_now")))
    before = F.lag("_now").over(Window.partitionBy("image_id").orderBy("week"))
    added = weekly.withColumn("_before", before).groupBy("week").agg(
        F.sum("scans").alias("scans"),
        F.count_if(F.col("_before").isNull()).alias("images"),
        *[F.sum(F.col(f"_now.{c}") - F.coalesce(F.col(f"_before.{c}"), F.lit(0))).alias(c) for c in COUNTS])
    span = history.agg(C.week_start(F.min("timestamp")).alias("_from"), C.week_start(F.max("timestamp")).alias("_to"))
    weeks = span.select(F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.join(added, "week", "left").select(
        "week", F.coalesce("scans", F.lit(0)).alias("scans"),
        *[F.sum(c).over(so_far).alias(c.removesuffix("_count")) for c in ("images", *COUNTS)])

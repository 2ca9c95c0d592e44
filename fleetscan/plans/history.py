"""Jobs over the scan history of a warehouse folder.

The ``*_SQL`` constants state the same results in plain SQL over tables named
as stored; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscan.operators import history
from fleetscan.plans.tables import load
from fleetscan.session import new_run_dir
from fleetscan.sources.tables import write_table


def rescan_drift(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """How the counts of images scanned more than once change from scan to scan."""
    return history.rescan_drift(*load(spark, warehouse_dir, "scan_history"))


def exposure_timeline(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fleet-wide vulnerability counts by week of scanning."""
    return history.exposure_timeline(*load(spark, warehouse_dir, "scan_history"))


def finding_lifecycle(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The life of every finding across repeated scans."""
    return history.finding_lifecycle(*load(spark, warehouse_dir, "scan_history", "scan_findings"))


def remediation_report(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the followed findings as ``finding_lifecycle`` and report per severity how they were resolved."""
    (vulns,) = load(spark, warehouse_dir, "vulnerabilities")
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "remediation")
    followed = write_table(finding_lifecycle(spark, warehouse_dir), f"{out}/finding_lifecycle")
    return history.remediation_report(followed, vulns)


RESCAN_DRIFT_SQL = """
SELECT * FROM (
  SELECT image_id, lag(timestamp) OVER w AS previous_timestamp, timestamp,
         total_vulnerabilities - lag(total_vulnerabilities) OVER w AS total_change,
         critical_count - lag(critical_count) OVER w AS critical_change,
         high_count - lag(high_count) OVER w AS high_change,
         medium_count - lag(medium_count) OVER w AS medium_change,
         low_count - lag(low_count) OVER w AS low_change,
         negligible_count - lag(negligible_count) OVER w AS negligible_change,
         unknown_count - lag(unknown_count) OVER w AS unknown_change
  FROM (SELECT DISTINCT * FROM scan_history)
  WINDOW w AS (PARTITION BY image_id ORDER BY timestamp))
WHERE previous_timestamp IS NOT NULL
"""

EXPOSURE_TIMELINE_SQL = """
WITH h AS (SELECT DISTINCT * FROM scan_history),
     weeks AS (SELECT unnest(generate_series(date_trunc('week', min(timestamp)),
                                             date_trunc('week', max(timestamp)), INTERVAL 7 DAY))::DATE AS week FROM h),
     latest AS (SELECT week, h.*, row_number() OVER (PARTITION BY week, image_id ORDER BY timestamp DESC) AS rn
                FROM weeks JOIN h ON h.timestamp < week + INTERVAL 7 DAY)
SELECT week, count(*) FILTER (WHERE timestamp >= week) AS scans, count(*) FILTER (WHERE rn = 1) AS images,
       (sum(total_vulnerabilities) FILTER (WHERE rn = 1))::BIGINT AS total_vulnerabilities,
       (sum(critical_count) FILTER (WHERE rn = 1))::BIGINT AS critical,
       (sum(high_count) FILTER (WHERE rn = 1))::BIGINT AS high,
       (sum(medium_count) FILTER (WHERE rn = 1))::BIGINT AS medium,
       (sum(low_count) FILTER (WHERE rn = 1))::BIGINT AS low,
       (sum(negligible_count) FILTER (WHERE rn = 1))::BIGINT AS negligible,
       (sum(unknown_count) FILTER (WHERE rn = 1))::BIGINT AS unknown
FROM latest GROUP BY week
"""

# For each finding, every scan of its image from the first one with it is marked present or not.
FINDING_LIFECYCLE_SQL = """
WITH s AS (SELECT DISTINCT image_id, timestamp FROM scan_history),
     f AS (SELECT DISTINCT * FROM scan_findings SEMI JOIN s USING (image_id, timestamp)),
     k AS (SELECT image_id, vulnerability_id, package_id, min(timestamp) AS first_seen,
                  max(timestamp) AS last_seen, count(*) AS scans_seen FROM f GROUP BY ALL),
     marks AS (SELECT k.image_id, k.vulnerability_id, k.package_id, s.timestamp, f.image_id IS NOT NULL AS present,
                      lag(f.image_id IS NOT NULL) OVER (PARTITION BY k.image_id, k.vulnerability_id, k.package_id
                                                       ORDER BY s.timestamp) AS earlier
               FROM k JOIN s ON s.image_id = k.image_id AND s.timestamp >= k.first_seen
               LEFT JOIN f ON f.image_id = k.image_id AND f.vulnerability_id = k.vulnerability_id
                          AND f.package_id = k.package_id AND f.timestamp = s.timestamp)
SELECT k.image_id, k.vulnerability_id, k.package_id, first_seen, last_seen, scans_seen,
       min(m.timestamp) FILTER (WHERE m.timestamp > last_seen) AS resolved_at,
       count(*) FILTER (WHERE present AND NOT earlier) AS reopened,
       any_value(f.fix_state) AS fix_state
FROM k JOIN marks m USING (image_id, vulnerability_id, package_id)
JOIN f ON f.image_id = k.image_id AND f.vulnerability_id = k.vulnerability_id
      AND f.package_id = k.package_id AND f.timestamp = last_seen
GROUP BY k.image_id, k.vulnerability_id, k.package_id, first_seen, last_seen, scans_seen
"""

REMEDIATION_REPORT_SQL = f"""
SELECT severity, count(*) AS findings, count(*) FILTER (WHERE resolved_at IS NULL) AS open,
       count(resolved_at) AS resolved, count(*) FILTER (WHERE reopened > 0) AS reopened,
       median(date_diff('microsecond', first_seen, resolved_at)) / 86400e6 AS median_days
FROM ({FINDING_LIFECYCLE_SQL}) LEFT JOIN vulnerabilities USING (vulnerability_id)
GROUP BY severity
"""

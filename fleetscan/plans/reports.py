"""Fleet report jobs over a warehouse folder.

Each job takes ``(spark, warehouse_dir)``, reads the stored tables it needs
with their declared schemas and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in plain SQL over tables named as stored;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.operators import integrity, reports
from fleetscan.plans.tables import load

_RANK_CASE = ("CASE upper(severity) WHEN 'CRITICAL' THEN 1 WHEN 'HIGH' THEN 2 "
              "WHEN 'MEDIUM' THEN 3 WHEN 'LOW' THEN 4 WHEN 'NEGLIGIBLE' THEN 5 "
              "WHEN 'UNKNOWN' THEN 6 ELSE 7 END")


def severity_distribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Vulnerabilities per stored severity, their share and severity rank."""
    (vulns,) = load(spark, warehouse_dir, "vulnerabilities")
    return reports.severity_distribution(vulns)


SEVERITY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT severity, count(*) AS count FROM vulnerabilities GROUP BY severity),
     t AS (SELECT count(*) AS total FROM vulnerabilities)
SELECT severity, count, 100.0::DOUBLE * count / total AS percentage,
       ({_RANK_CASE})::INTEGER AS rank
FROM c, t ORDER BY rank, severity NULLS LAST
"""


def severity_levels(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Distinct stored severity values."""
    (vulns,) = load(spark, warehouse_dir, "vulnerabilities")
    return reports.severity_levels(vulns)


SEVERITY_LEVELS_SQL = "SELECT DISTINCT severity FROM vulnerabilities"


def scan_coverage(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Scanned images, all images and the percentage scanned."""
    (images,) = load(spark, warehouse_dir, "images")
    return reports.scan_coverage(images)


SCAN_COVERAGE_SQL = """
SELECT count(*) FILTER (WHERE is_scanned) AS scanned_images, count(*) AS total_images,
       100.0::DOUBLE * count(*) FILTER (WHERE is_scanned) / nullif(count(*), 0) AS percent_scanned
FROM images
"""


def vulnerabilities_per_image(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Raw matches in scan summaries and their mean per scanned image."""
    meta, images = load(spark, warehouse_dir, "scan_metadata", "images")
    return reports.vulnerabilities_per_image(meta, images)


VULNERABILITIES_PER_IMAGE_SQL = """
WITH s AS (SELECT coalesce(sum(total_vulnerabilities), 0)::BIGINT AS total_vulnerabilities
           FROM scan_metadata),
     i AS (SELECT count(*) FILTER (WHERE is_scanned) AS scanned_images FROM images)
SELECT total_vulnerabilities, scanned_images,
       total_vulnerabilities::DOUBLE / nullif(scanned_images, 0) AS per_scanned_image
FROM s, i
"""


def severity_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fleet-wide match counts per severity bucket."""
    (meta,) = load(spark, warehouse_dir, "scan_metadata")
    return reports.severity_totals(meta)


SEVERITY_TOTALS_SQL = """
WITH s AS (SELECT coalesce(sum(critical_count), 0)::BIGINT AS c, coalesce(sum(high_count), 0)::BIGINT AS h,
                  coalesce(sum(medium_count), 0)::BIGINT AS m, coalesce(sum(low_count), 0)::BIGINT AS l,
                  coalesce(sum(negligible_count), 0)::BIGINT AS n, coalesce(sum(unknown_count), 0)::BIGINT AS u
           FROM scan_metadata)
SELECT 'Critical' AS severity, c AS count FROM s UNION ALL SELECT 'High', h FROM s
UNION ALL SELECT 'Medium', m FROM s UNION ALL SELECT 'Low', l FROM s
UNION ALL SELECT 'Negligible', n FROM s UNION ALL SELECT 'Unknown', u FROM s
"""


def fleet_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row: coverage, raw matches, matches per scanned image, bucket sums."""
    images, meta = load(spark, warehouse_dir, "images", "scan_metadata")
    return reports.fleet_summary(images, meta)


FLEET_SUMMARY_SQL = """
WITH i AS (SELECT count(*) FILTER (WHERE is_scanned) AS scanned_images, count(*) AS total_images
           FROM images),
     s AS (SELECT coalesce(sum(total_vulnerabilities), 0)::BIGINT AS total_vulnerabilities,
                  coalesce(sum(critical_count), 0)::BIGINT AS critical,
                  coalesce(sum(high_count), 0)::BIGINT AS high,
                  coalesce(sum(medium_count), 0)::BIGINT AS medium,
                  coalesce(sum(low_count), 0)::BIGINT AS low,
                  coalesce(sum(negligible_count), 0)::BIGINT AS negligible,
                  coalesce(sum(unknown_count), 0)::BIGINT AS unknown
           FROM scan_metadata)
SELECT scanned_images, total_images,
       100.0::DOUBLE * scanned_images / nullif(total_images, 0) AS percent_scanned,
       total_vulnerabilities, total_vulnerabilities::DOUBLE / nullif(scanned_images, 0) AS per_scanned_image,
       critical, high, medium, low, negligible, unknown
FROM i, s
"""


def status_breakdown(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Images and pulls per (download_status, is_scanned)."""
    (images,) = load(spark, warehouse_dir, "images")
    return reports.status_breakdown(images)


STATUS_BREAKDOWN_SQL = """
SELECT download_status, is_scanned, count(*) AS images, sum(pull_count)::BIGINT AS pulls
FROM images GROUP BY download_status, is_scanned
"""


def image_exposure(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per image: findings and distinct vulnerabilities."""
    images, findings = load(spark, warehouse_dir, "images", "image_vulnerabilities")
    return reports.image_exposure(images, findings)


IMAGE_EXPOSURE_SQL = """
WITH f AS (SELECT image_id, count(*) AS findings, count(DISTINCT vulnerability_id) AS dv
           FROM image_vulnerabilities GROUP BY image_id)
SELECT i.image_id, i.image_name, i.publisher, i.is_scanned,
       coalesce(f.findings, 0)::BIGINT AS findings, coalesce(f.dv, 0)::BIGINT AS distinct_vulnerabilities
FROM images i LEFT JOIN f ON f.image_id = i.image_id
"""


def finding_star_join(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Findings widened with vulnerability and image attributes."""
    findings, vulns, images = load(spark, warehouse_dir, "image_vulnerabilities",
                                   "vulnerabilities", "images")
    return reports.finding_star_join(findings, vulns, images)


FINDING_STAR_JOIN_SQL = """
SELECT f.image_id, f.vulnerability_id, f.package_id, f.fix_state, v.vulnerability_name, v.severity,
       i.image_name, i.publisher, i.created_at, i.is_scanned
FROM image_vulnerabilities f JOIN vulnerabilities v ON v.vulnerability_id = f.vulnerability_id
JOIN images i ON i.image_id = f.image_id
"""


def top_vulnerabilities_by_occurrence(spark: SparkSession, warehouse_dir: str,
                                      k: int = 20) -> DataFrame:
    """The k vulnerabilities with the most findings (an image once per package)."""
    findings, vulns, images = load(spark, warehouse_dir, "image_vulnerabilities",
                                   "vulnerabilities", "images")
    return reports.top_vulnerabilities_by_occurrence(findings, vulns, images, k)


TOP_VULNERABILITIES_BY_OCCURRENCE_SQL = """
WITH c AS (SELECT f.vulnerability_id, count(*) AS occurrence_count
           FROM image_vulnerabilities f WHERE f.image_id IN (SELECT image_id FROM images)
           GROUP BY f.vulnerability_id),
     r AS (SELECT v.vulnerability_name, v.severity, c.occurrence_count,
                  row_number() OVER (ORDER BY c.occurrence_count DESC, v.vulnerability_name NULLS LAST,
                                     v.vulnerability_id) AS rank
           FROM c JOIN vulnerabilities v ON v.vulnerability_id = c.vulnerability_id)
SELECT rank::INTEGER AS rank, vulnerability_name, severity, occurrence_count FROM r WHERE rank <= 20
"""


def top_vulnerabilities_by_prevalence(spark: SparkSession, warehouse_dir: str,
                                      k: int = 20) -> DataFrame:
    """The k vulnerabilities affecting the largest share of scanned images."""
    findings, vulns, images = load(spark, warehouse_dir, "image_vulnerabilities",
                                   "vulnerabilities", "images")
    return reports.top_vulnerabilities_by_prevalence(findings, vulns, images, k)


TOP_VULNERABILITIES_BY_PREVALENCE_SQL = """
WITH a AS (SELECT vulnerability_id, count(DISTINCT image_id) AS affected_images
           FROM image_vulnerabilities GROUP BY vulnerability_id),
     t AS (SELECT count(DISTINCT image_id) FILTER (WHERE is_scanned) AS total_scanned_images FROM images),
     r AS (SELECT v.vulnerability_name, v.severity, a.affected_images,
                  row_number() OVER (ORDER BY a.affected_images DESC, v.vulnerability_name NULLS LAST,
                                     v.vulnerability_id) AS rank
           FROM a JOIN vulnerabilities v ON v.vulnerability_id = a.vulnerability_id)
SELECT rank::INTEGER AS rank, vulnerability_name, severity, affected_images, total_scanned_images,
       100.0::DOUBLE * affected_images / nullif(total_scanned_images, 0) AS percentage
FROM r, t WHERE rank <= 20 ORDER BY rank
"""


def top_vulnerabilities_by_images(spark: SparkSession, warehouse_dir: str,
                                  k: int = 5) -> DataFrame:
    """The k vulnerability names found in the most distinct images."""
    findings, vulns = load(spark, warehouse_dir, "image_vulnerabilities", "vulnerabilities")
    return reports.top_vulnerabilities_by_images(findings, vulns, k)


TOP_VULNERABILITIES_BY_IMAGES_SQL = """
WITH c AS (SELECT v.vulnerability_name, count(DISTINCT f.image_id) AS image_count
           FROM image_vulnerabilities f JOIN vulnerabilities v ON v.vulnerability_id = f.vulnerability_id
           GROUP BY v.vulnerability_name),
     r AS (SELECT *, row_number() OVER (ORDER BY image_count DESC, vulnerability_name NULLS LAST) AS rank
           FROM c)
SELECT rank::INTEGER AS rank, vulnerability_name, image_count FROM r WHERE rank <= 5
"""


def publisher_exposure(spark: SparkSession, warehouse_dir: str, k: int = 50) -> DataFrame:
    """The k publishers whose images carry the most findings."""
    images, findings = load(spark, warehouse_dir, "images", "image_vulnerabilities")
    return reports.publisher_exposure(images, findings, k)


PUBLISHER_EXPOSURE_BASE_SQL = """
WITH f AS (SELECT image_id, count(*) AS n FROM image_vulnerabilities GROUP BY image_id),
     p AS (SELECT i.publisher, count(DISTINCT i.image_id) AS image_count,
                  coalesce(sum(f.n), 0)::BIGINT AS total_vulnerabilities
           FROM images i LEFT JOIN f ON f.image_id = i.image_id GROUP BY i.publisher),
     r AS (SELECT *, row_number() OVER (ORDER BY total_vulnerabilities DESC, publisher NULLS LAST) AS rank
           FROM p)
SELECT rank::INTEGER AS rank, publisher, image_count, total_vulnerabilities FROM r WHERE rank <= 50
"""

PUBLISHER_EXPOSURE_SQL = PUBLISHER_EXPOSURE_BASE_SQL


def top_publishers(spark: SparkSession, warehouse_dir: str, k: int = 10) -> DataFrame:
    """The k publishers with the most images."""
    (images,) = load(spark, warehouse_dir, "images")
    return reports.top_publishers(images, k)


TOP_PUBLISHERS_SQL = """
WITH p AS (SELECT publisher, count(*) AS image_count FROM images GROUP BY publisher),
     r AS (SELECT *, row_number() OVER (ORDER BY image_count DESC, publisher NULLS LAST) AS rank FROM p)
SELECT rank::INTEGER AS rank, publisher, image_count FROM r WHERE rank <= 10
"""


def vulnerability_image_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per vulnerability with findings: affected images, findings, scanned share."""
    findings, vulns, images = load(spark, warehouse_dir, "image_vulnerabilities",
                                   "vulnerabilities", "images")
    return reports.vulnerability_image_counts(findings, vulns, images)


VULNERABILITY_IMAGE_COUNTS_SQL = """
WITH a AS (SELECT vulnerability_id, count(DISTINCT image_id) AS affected_images, count(*) AS findings
           FROM image_vulnerabilities GROUP BY vulnerability_id),
     t AS (SELECT count(DISTINCT image_id) FILTER (WHERE is_scanned) AS s FROM images)
SELECT a.vulnerability_id, v.vulnerability_name, v.severity, a.affected_images, a.findings,
       100.0::DOUBLE * a.affected_images / nullif(t.s, 0) AS scanned_share
FROM a LEFT JOIN vulnerabilities v ON v.vulnerability_id = a.vulnerability_id, t
"""


def vulnerability_reach_approx(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Approximate distinct affected images per vulnerability (HyperLogLog++)."""
    findings, vulns = load(spark, warehouse_dir, "image_vulnerabilities", "vulnerabilities")
    return reports.vulnerability_reach_approx(findings, vulns)


def scanned_cohort(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Images with a known pull count, with a definite scanned flag."""
    (images,) = load(spark, warehouse_dir, "images")
    return images.where(F.col("pull_count").isNotNull()).select(
        "image_id", "pull_count", F.coalesce(F.col("is_scanned"), F.lit(False)).alias("is_scanned"),
        "created_at")


SCANNED_COHORT_SQL = """
SELECT image_id, pull_count, coalesce(is_scanned, false) AS is_scanned, created_at
FROM images WHERE pull_count IS NOT NULL
"""


def warehouse_integrity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Violations of the ten key and referential rules."""
    tables = load(spark, warehouse_dir, "images", "vulnerabilities", "packages",
                  "image_vulnerabilities", "scan_metadata")
    return integrity.warehouse_integrity(*tables)


WAREHOUSE_INTEGRITY_SQL = """
SELECT 'duplicate_image_id' AS rule, coalesce(sum(c - 1), 0)::BIGINT AS violations
  FROM (SELECT count(*) c FROM images WHERE image_id IS NOT NULL GROUP BY image_id)
UNION ALL SELECT 'duplicate_image_name', coalesce(sum(c - 1), 0)::BIGINT
  FROM (SELECT count(*) c FROM images WHERE image_name IS NOT NULL GROUP BY image_name)
UNION ALL SELECT 'duplicate_vulnerability_name', coalesce(sum(c - 1), 0)::BIGINT
  FROM (SELECT count(*) c FROM vulnerabilities WHERE vulnerability_name IS NOT NULL GROUP BY vulnerability_name)
UNION ALL SELECT 'duplicate_package', coalesce(sum(c - 1), 0)::BIGINT
  FROM (SELECT count(*) c FROM packages WHERE name IS NOT NULL AND version IS NOT NULL GROUP BY name, version)
UNION ALL SELECT 'duplicate_finding', coalesce(sum(c - 1), 0)::BIGINT
  FROM (SELECT count(*) c FROM image_vulnerabilities
        WHERE image_id IS NOT NULL AND vulnerability_id IS NOT NULL AND package_id IS NOT NULL
        GROUP BY image_id, vulnerability_id, package_id)
UNION ALL SELECT 'finding_unknown_image', count(*)::BIGINT FROM image_vulnerabilities f
  WHERE NOT EXISTS (SELECT 1 FROM images i WHERE i.image_id = f.image_id)
UNION ALL SELECT 'finding_unknown_vulnerability', count(*)::BIGINT FROM image_vulnerabilities f
  WHERE NOT EXISTS (SELECT 1 FROM vulnerabilities v WHERE v.vulnerability_id = f.vulnerability_id)
UNION ALL SELECT 'finding_unknown_package', count(*)::BIGINT FROM image_vulnerabilities f
  WHERE NOT EXISTS (SELECT 1 FROM packages p WHERE p.package_id = f.package_id)
UNION ALL SELECT 'summary_unknown_image', count(*)::BIGINT FROM scan_metadata s
  WHERE NOT EXISTS (SELECT 1 FROM images i WHERE i.image_id = s.image_id)
UNION ALL SELECT 'scanned_without_time', count(*)::BIGINT FROM images
  WHERE is_scanned AND last_scanned IS NULL
"""


def package_exposure(spark: SparkSession, warehouse_dir: str, k: int = 20) -> DataFrame:
    """The k packages whose findings reach the most distinct images."""
    findings, packages = load(spark, warehouse_dir, "image_vulnerabilities", "packages")
    return reports.package_exposure(findings, packages, k)


PACKAGE_EXPOSURE_SQL = """
WITH a AS (SELECT package_id, count(DISTINCT image_id) AS affected_images, count(*) AS findings,
                  count(DISTINCT vulnerability_id) AS vulnerabilities
           FROM image_vulnerabilities GROUP BY package_id),
     r AS (SELECT p.name AS package_name, p.version AS package_version, a.affected_images, a.findings,
                  a.vulnerabilities,
                  row_number() OVER (ORDER BY a.affected_images DESC, p.name NULLS LAST,
                                     p.version NULLS LAST, p.package_id) AS rank
           FROM a JOIN packages p ON p.package_id = a.package_id)
SELECT rank::INTEGER AS rank, package_name, package_version, affected_images, findings, vulnerabilities
FROM r WHERE rank <= 20
"""


def fix_availability(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Findings and affected images per severity and fix state."""
    findings, vulns = load(spark, warehouse_dir, "image_vulnerabilities", "vulnerabilities")
    return reports.fix_availability(findings, vulns)


FIX_AVAILABILITY_SQL = f"""
SELECT v.severity, f.fix_state, count(*) AS findings, count(DISTINCT f.image_id) AS affected_images,
       ({_RANK_CASE.replace('severity', 'v.severity')})::INTEGER AS rank
FROM image_vulnerabilities f JOIN vulnerabilities v ON v.vulnerability_id = f.vulnerability_id
GROUP BY v.severity, f.fix_state
"""


def publisher_severity_mix(spark: SparkSession, warehouse_dir: str, k: int = 50) -> DataFrame:
    """Findings by severity for each of the k most exposed publishers."""
    return reports.publisher_severity_mix(*load(spark, warehouse_dir, "images", "image_vulnerabilities", "vulnerabilities"), k)


PUBLISHER_SEVERITY_MIX_SQL = """
WITH f AS (SELECT i.publisher, v.image_id, upper(d.severity) AS s FROM images i
           LEFT JOIN image_vulnerabilities v USING (image_id) LEFT JOIN vulnerabilities d USING (vulnerability_id)),
     p AS (SELECT publisher, count(image_id) AS total_vulnerabilities,
                  count(*) FILTER (WHERE s = 'CRITICAL') AS critical, count(*) FILTER (WHERE s = 'HIGH') AS high,
                  count(*) FILTER (WHERE s = 'MEDIUM') AS medium, count(*) FILTER (WHERE s = 'LOW') AS low,
                  count(*) FILTER (WHERE s = 'NEGLIGIBLE') AS negligible, count(*) FILTER (WHERE s = 'UNKNOWN') AS unknown,
                  count(image_id) FILTER (WHERE s IS NULL OR s NOT IN
                    ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'NEGLIGIBLE', 'UNKNOWN')) AS other
           FROM f GROUP BY publisher)
SELECT (row_number() OVER (ORDER BY total_vulnerabilities DESC, publisher NULLS LAST))::INTEGER AS rank, * FROM p
QUALIFY rank <= 50
"""


def popularity_exposure(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Findings per image and share with a critical one, by power of ten of the pull count."""
    return reports.popularity_exposure(*load(spark, warehouse_dir, "images", "image_vulnerabilities", "vulnerabilities"))


POPULARITY_EXPOSURE_SQL = """
WITH p AS (SELECT i.image_id, any_value(CASE WHEN pull_count = 0 THEN 0 ELSE
                    rpad('1', length(pull_count::VARCHAR)::INTEGER, '0')::BIGINT END) AS pulls_from,
                  count(f.image_id) AS n, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS c
           FROM images i LEFT JOIN image_vulnerabilities f USING (image_id) LEFT JOIN vulnerabilities USING (vulnerability_id)
           WHERE download_status = 'success' AND pull_count >= 0 GROUP BY i.image_id)
SELECT pulls_from, count(*) AS images, avg(n) AS mean_findings, median(n) AS median_findings,
       100.0::DOUBLE * count(*) FILTER (WHERE n = 0) / count(*) AS percent_clean,
       100.0::DOUBLE * count(*) FILTER (WHERE c > 0) / count(*) AS percent_critical
FROM p GROUP BY pulls_from
"""

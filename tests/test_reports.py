"""Fleet reports against their SQL statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from fleetscan.plans import reports as R
from tests.compare import assert_same

CASES = [
    ("severity_distribution", R.severity_distribution, R.SEVERITY_DISTRIBUTION_SQL),
    ("severity_levels", R.severity_levels, R.SEVERITY_LEVELS_SQL),
    ("scan_coverage", R.scan_coverage, R.SCAN_COVERAGE_SQL),
    ("vulnerabilities_per_image", R.vulnerabilities_per_image, R.VULNERABILITIES_PER_IMAGE_SQL),
    ("severity_totals", R.severity_totals, R.SEVERITY_TOTALS_SQL),
    ("fleet_summary", R.fleet_summary, R.FLEET_SUMMARY_SQL),
    ("status_breakdown", R.status_breakdown, R.STATUS_BREAKDOWN_SQL),
    ("image_exposure", R.image_exposure, R.IMAGE_EXPOSURE_SQL),
    ("finding_star_join", R.finding_star_join, R.FINDING_STAR_JOIN_SQL),
    ("top_vulnerabilities_by_occurrence", R.top_vulnerabilities_by_occurrence,
     R.TOP_VULNERABILITIES_BY_OCCURRENCE_SQL),
    ("top_vulnerabilities_by_prevalence", R.top_vulnerabilities_by_prevalence,
     R.TOP_VULNERABILITIES_BY_PREVALENCE_SQL),
    ("top_vulnerabilities_by_images", R.top_vulnerabilities_by_images,
     R.TOP_VULNERABILITIES_BY_IMAGES_SQL),
    ("publisher_exposure", R.publisher_exposure, R.PUBLISHER_EXPOSURE_SQL),
    ("top_publishers", R.top_publishers, R.TOP_PUBLISHERS_SQL),
    ("vulnerability_image_counts", R.vulnerability_image_counts, R.VULNERABILITY_IMAGE_COUNTS_SQL),
    ("scanned_cohort", R.scanned_cohort, R.SCANNED_COHORT_SQL),
    ("warehouse_integrity", R.warehouse_integrity, R.WAREHOUSE_INTEGRITY_SQL),
    ("package_exposure", R.package_exposure, R.PACKAGE_EXPOSURE_SQL),
    ("publisher_severity_mix", R.publisher_severity_mix, R.PUBLISHER_SEVERITY_MIX_SQL),
    ("popularity_exposure", R.popularity_exposure, R.POPULARITY_EXPOSURE_SQL),
    ("fix_availability", R.fix_availability, R.FIX_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    warehouse = request.getfixturevalue(folder)
    assert_same(job(spark, warehouse), sql, warehouse)


def test_severity_distribution_order(spark, sf001):
    rows = R.severity_distribution(spark, sf001).collect()
    ranks = [r["rank"] for r in rows]
    assert ranks == sorted(ranks)
    assert abs(sum(r["percentage"] for r in rows) - 100.0) < 1e-9


def test_reach_within_five_percent(spark, odd):
    approx = {r["vulnerability_id"]: r["approx_images"]
              for r in R.vulnerability_reach_approx(spark, odd).collect()}
    exact = {r["vulnerability_id"]: r["affected_images"]
             for r in R.vulnerability_image_counts(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for vid, n in exact.items():
        assert abs(approx[vid] - n) <= -(-n * 5 // 100) and approx[vid] >= 1

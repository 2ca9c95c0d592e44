"""Weekly trend chain and distribution jobs against their SQL statements."""

from __future__ import annotations

import pytest

from fleetscan.plans import statistics as S
from fleetscan.plans import trends as T
from tests.compare import assert_same

CASES = [
    ("top_vulnerability_findings", T.top_vulnerability_findings, T.TOP_VULNERABILITY_FINDINGS_SQL),
    ("weekly_scanned_images", T.weekly_scanned_images, T.WEEKLY_SCANNED_IMAGES_SQL),
    ("weekly_affected_images", T.weekly_affected_images, T.WEEKLY_AFFECTED_IMAGES_SQL),
    ("weekly_prevalence", T.weekly_prevalence, T.WEEKLY_PREVALENCE_SQL),
    ("prevalence_pivot", T.prevalence_pivot, T.PREVALENCE_PIVOT_SQL),
    ("iqr_bounds", T.iqr_bounds, T.IQR_BOUNDS_SQL),
    ("iqr_outlier_filter", T.iqr_outlier_filter, T.IQR_OUTLIER_FILTER_SQL),
    ("series_zero_fill", T.series_zero_fill, T.SERIES_ZERO_FILL_SQL),
    ("rolling_mean", T.rolling_mean, T.ROLLING_MEAN_SQL),
    ("vulnerability_trend", T.vulnerability_trend, T.VULNERABILITY_TREND_SQL),
    ("creation_histogram", S.creation_histogram, S.CREATION_HISTOGRAM_SQL),
    ("creation_kde", S.creation_kde, S.CREATION_KDE_SQL),
    ("pull_count_stats", S.pull_count_stats, S.PULL_COUNT_STATS_SQL),
    ("pull_count_log_histogram", S.pull_count_log_histogram, S.PULL_COUNT_LOG_HISTOGRAM_SQL),
    ("pull_count_log_kde", S.pull_count_log_kde, S.PULL_COUNT_LOG_KDE_SQL),
    ("publisher_power_law", S.publisher_power_law, S.PUBLISHER_POWER_LAW_SQL),
    ("publisher_exposure_fit", S.publisher_exposure_fit, S.PUBLISHER_EXPOSURE_FIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd", "sf0001"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    warehouse = request.getfixturevalue(folder)
    assert_same(job(spark, warehouse), sql, warehouse)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_median_within_bound(spark, request, folder):
    import pandas as pd
    wh = request.getfixturevalue(folder)
    images = pd.read_parquet(f"{wh}/images.parquet")
    known = images[images.pull_count.notna()]
    scanned = known[known.is_scanned.fillna(False).astype(bool)]
    cohorts = {"all": known.pull_count, "scanned": scanned.pull_count}
    for r in S.pull_count_median_approx(spark, wh).collect():
        values = cohorts[r["cohort"]]
        assert r["images"] == len(values)
        m = r["approx_median"]
        assert m in set(values)
        assert (values <= m).sum() >= 0.49 * len(values)
        assert (values >= m).sum() >= 0.49 * len(values)

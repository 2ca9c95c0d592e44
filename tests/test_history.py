"""Scan history jobs against their SQL statements and a hand-made history."""

from __future__ import annotations

import datetime

import pytest

from fleetscan.operators import history
from fleetscan.plans import history as H
from tests.compare import assert_same

CASES = [
    (H.rescan_drift, H.RESCAN_DRIFT_SQL),
    (H.exposure_timeline, H.EXPOSURE_TIMELINE_SQL),
    (H.finding_lifecycle, H.FINDING_LIFECYCLE_SQL),
    (H.remediation_report, H.REMEDIATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, folder, job, sql):
    warehouse = request.getfixturevalue(folder)
    assert_same(job(spark, warehouse), sql, warehouse)


def test_finding_comes_back_and_is_resolved(spark):
    day = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
    scans = spark.createDataFrame([(1, d) for d in day] + [(1, day[0])], "image_id long, timestamp timestamp_ntz")
    rows = [(1, day[i], 7, 9, state) for i, state in ((0, "a"), (0, "a"), (2, "b"), (3, None))]
    found = spark.createDataFrame(
        rows + [(2, day[0], 7, 9, "no such scan")],
        "image_id long, timestamp timestamp_ntz, vulnerability_id long, package_id long, fix_state string")
    (row,) = history.finding_lifecycle(scans, found).collect()
    assert tuple(row) == (1, 7, 9, day[0], day[3], 3, day[4], 1, None)

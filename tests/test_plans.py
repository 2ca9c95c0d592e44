"""Physical-plan checks: pruning and pushdown reach the scan, no Python in
report plans, and windows without partitioning only ever see k rows."""

from __future__ import annotations

import re

import pytest

from fleetscan.plans import catalog, notebook, reports, statistics, trends
from tests.compare import rows_of


def _formatted(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_pruning_and_pushdown(spark, sf001, capsys):
    text = _formatted(reports.scanned_cohort(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(pull_count)]" in text
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "image_name" not in schema and "short_description" not in schema


@pytest.mark.parametrize("job", [
    reports.publisher_exposure, reports.top_vulnerabilities_by_prevalence,
    reports.vulnerability_image_counts, trends.weekly_affected_images,
    statistics.creation_kde, reports.fleet_summary,
])
def test_no_python_in_report_plans(spark, sf001, capsys, job):
    text = _formatted(job(spark, sf001), capsys)
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_unpartitioned_window_only_after_top_k(spark, sf001, capsys):
    text = _formatted(reports.publisher_exposure(spark, sf001), capsys)
    tree = text.split("\n\n")[0]
    lines = tree.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window" in line)
    assert "TakeOrderedAndProject" in lines[window + 1]


def test_fact_aggregated_before_publisher_join(spark, sf001, capsys):
    text = _formatted(reports.publisher_exposure(spark, sf001), capsys)
    tree = text.split("\n\n")[0]
    join = tree.index("Join")
    # The findings side reaches the join through its own aggregate.
    assert "HashAggregate" in tree[join:]


def test_next_catalog_page_sorts_nothing(spark, sf0001, tmp_path, capsys):
    first = catalog.catalog_page(spark, sf0001, 0, 100, out_dir=str(tmp_path)).toPandas()
    page = catalog.catalog_page(spark, str(tmp_path), 100, 100)
    text = _formatted(page, capsys)
    assert "Sort" not in text and "Exchange" not in text
    assert "GreaterThan(position,100), LessThanOrEqual(position,200)" in text
    assert [*first.position, *page.toPandas().position] == list(range(1, 201))


def test_findings_are_scanned_once_for_integrity(spark, sf0001, capsys):
    # Equal exchanges are run once.
    text = _formatted(reports.warehouse_integrity(spark, sf0001), capsys)
    assert len(set(re.findall(r"Location: [^\n]*image_vulnerabilities[^\n]*\n[^\n]*", text))) == 1


def test_notebook_writes_what_the_single_jobs_return(spark, sf0001, tmp_path):
    listed = {r["figure"]: r for r in notebook.analytics_notebook(spark, sf0001, str(tmp_path)).collect()}
    singles = notebook.FIGURES | {"weekly_prevalence": trends.weekly_prevalence, "vulnerability_trend": trends.vulnerability_trend,
                                  "publisher_power_law": statistics.publisher_power_law}
    assert set(listed) == set(singles)
    for name, job in singles.items():
        want = rows_of(job(spark, sf0001).toPandas())
        assert rows_of(spark.read.parquet(listed[name]["path"]).toPandas()) == want, name
        assert listed[name]["rows"] == len(want)

"""Matches against the stored dimensions: resolved ids and contradicted severities."""

from __future__ import annotations

import pandas as pd
import pytest

from fleetscan.plans import ingest


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_severity_conflicts_row_by_row(spark, request, folder):
    warehouse = request.getfixturevalue(folder)
    stored = spark.read.parquet(f"{warehouse}/vulnerabilities.parquet").collect()
    by_name: dict[str, list] = {}
    for m in ingest.match_flatten(spark, warehouse).collect():
        if m["vulnerability_name"] is not None and m["severity"] is not None:
            by_name.setdefault(m["vulnerability_name"], []).append(m)
    want = {}
    for v in stored:
        matches = by_name.get(v["vulnerability_name"], [])
        conflicts = sum(m["severity"] != v["severity"] for m in matches)
        if conflicts:
            last = max(matches, key=lambda m: (m["attempted_at"], m["image_name"], m["match_pos"]))
            want[v["vulnerability_id"]] = (v["vulnerability_name"], v["severity"], len(matches), conflicts, last["severity"])
    got = ingest.severity_conflicts(spark, warehouse).collect()
    assert len(got) == len(want)
    assert {r["vulnerability_id"]: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_finding_key_lookup_row_by_row(spark, request, folder):
    """Every looked-up match carries the ids stored for its names, and only unknown names drop out."""
    warehouse = request.getfixturevalue(folder)

    def read(name: str) -> list[tuple]:
        return [tuple(r) for r in spark.read.parquet(f"{warehouse}/{name}.parquet").collect()]

    vulns: dict[str, set[int]] = {}
    packages: dict[tuple, set[int]] = {}
    for i, name, _ in read("vulnerabilities"):
        vulns.setdefault(name, set()).add(i)
    for i, name, version in read("packages"):
        packages.setdefault((name, version), set()).add(i)
    want = []
    for m in ingest._matches(spark, warehouse).collect():
        if m["vulnerability_name"] is None or m["package_name"] is None or m["package_version"] is None:
            continue
        ids = vulns.get(m["vulnerability_name"]), packages.get((m["package_name"], m["package_version"]))
        if all(ids):
            want.append((m["image_name"], m["attempted_at"], m["match_pos"], m["image_id"], min(ids[0]), min(ids[1]), m["fix_state"]))
    got = [tuple(r) for r in ingest.finding_key_lookup(spark, warehouse).collect()]
    assert pd.Series(got, dtype=object).value_counts().to_dict() == pd.Series(want, dtype=object).value_counts().to_dict()

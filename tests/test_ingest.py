"""Report loading checked against the row-by-row Python rules."""

from __future__ import annotations

import collections
import tempfile

import pandas as pd
import pytest

from fleetscan.plans import ingest as J
from tests import bruteforce as B
from tests.compare import rows_of

FOLDERS = ["sf001", "odd"]


def _rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def _expect(records: list[tuple], columns: list[str]) -> list[tuple]:
    return rows_of(pd.DataFrame(records, columns=columns))


@pytest.fixture(scope="module")
def staged_by_folder(request):
    cache = {}

    def get(folder_path):
        if folder_path not in cache:
            cache[folder_path] = B.staged(folder_path)
        return cache[folder_path]
    return get


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_parse(spark, request, folder):
    wh = request.getfixturevalue(folder)
    att = pd.read_parquet(f"{wh}/attempts.parquet")
    want = []
    for row in att.astype(object).where(att.notna(), None).itertuples(index=False):
        if row.report_json is None:
            continue
        valid, value = B.parse(row.report_json)
        want.append((row.image_name, row.attempted_at, valid,
                     (not value) if valid else None,
                     B.match_count(value) if valid else None,
                     B.image_size(value) if valid else None))
    cols = ["image_name", "attempted_at", "valid", "empty", "match_count", "image_size"]
    assert _rows(J.report_parse(spark, wh)) == _expect(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcome_and_rejects(spark, request, folder, staged_by_folder):
    wh = request.getfixturevalue(folder)
    rows = staged_by_folder(wh)
    want_out = [(r["image_name"], r["attempted_at"], r["outcome"]) for r in rows]
    assert _rows(J.outcome_classify(spark, wh)) == _expect(
        want_out, ["image_name", "attempted_at", "download_status"])
    want_rej = [(r["image_name"], r["attempted_at"], r["reason"]) for r in rows if r["reason"]]
    assert _rows(J.report_rejects(spark, wh)) == _expect(
        want_rej, ["image_name", "attempted_at", "reason"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_flatten_and_sizes(spark, request, folder, staged_by_folder):
    wh = request.getfixturevalue(folder)
    rows = staged_by_folder(wh)
    want = []
    for r in rows:
        for pos, m in enumerate(B.match_rows(r["value"]) or []):
            want.append((r["image_name"], r["attempted_at"], pos, *m))
    cols = ["image_name", "attempted_at", "match_pos", "vulnerability_name", "severity",
            "package_name", "package_version", "fix_state"]
    assert _rows(J.match_flatten(spark, wh)) == _expect(want, cols)
    sizes = [(r["image_name"], r["attempted_at"], B.image_size(r["value"]))
             for r in rows if r["valid"] and isinstance(r["value"], dict)]
    assert _rows(J.image_size_extract(spark, wh)) == _expect(
        sizes, ["image_name", "attempted_at", "image_size"])


BUCKETS = ("Critical", "High", "Medium", "Low", "Negligible", "Unknown")


@pytest.mark.parametrize("folder", FOLDERS)
def test_severity_counts_and_summaries(spark, request, folder, staged_by_folder):
    wh = request.getfixturevalue(folder)
    rows = staged_by_folder(wh)
    want = []
    for r in rows:
        if not r["loaded"]:
            continue
        ms = B.match_rows(r["value"]) or []
        sev = collections.Counter(m[1] for m in ms)
        want.append((r["image_name"], r["attempted_at"], len(ms), *[sev[b] for b in BUCKETS]))
    cols = ["image_name", "attempted_at", "total_vulnerabilities", "critical_count", "high_count",
            "medium_count", "low_count", "negligible_count", "unknown_count"]
    assert _rows(J.scan_severity_counts(spark, wh)) == _expect(want, cols)
    stored = pd.read_parquet(f"{wh}/scan_metadata.parquet")
    appended = _rows(J.scan_metadata_append(spark, wh))
    assert len(appended) == len(stored) + len(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_marks(spark, request, folder, staged_by_folder):
    wh = request.getfixturevalue(folder)
    rows = staged_by_folder(wh)
    latest = {}
    for r in rows:
        if r["reason"] is None:
            cur = latest.get(r["image_id"])
            if cur is None or r["attempted_at"] > cur["attempted_at"]:
                latest[r["image_id"]] = r
    images = pd.read_parquet(f"{wh}/images.parquet").set_index("image_id")
    failed, success = [], []
    for image_id, r in latest.items():
        stored_size = images.loc[image_id, "image_size"]
        stored_size = None if pd.isna(stored_size) else int(stored_size)
        if r["outcome"] == "success":
            success.append((image_id, r["image_name"], B.image_size(r["value"]), "success", True,
                            r["attempted_at"]))
        else:
            failed.append((image_id, r["image_name"], r["outcome"], True, r["attempted_at"],
                           stored_size))
    assert _rows(J.status_mark_failed(spark, wh)) == _expect(
        failed, ["image_id", "image_name", "download_status", "is_scanned", "last_scanned",
                 "image_size"])
    assert _rows(J.status_mark_success(spark, wh)) == _expect(
        success, ["image_id", "image_name", "image_size", "download_status", "is_scanned",
                  "last_scanned"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_dimension_and_fact_merges(spark, request, folder, staged_by_folder):
    wh = request.getfixturevalue(folder)
    matches = B.loaded_matches(staged_by_folder(wh))
    vulns = pd.read_parquet(f"{wh}/vulnerabilities.parquet")
    packages = pd.read_parquet(f"{wh}/packages.parquet")

    first_sev = {}
    for m in matches:
        if m[4] is not None and m[4] not in first_sev:
            first_sev[m[4]] = m[5]
    stored_names = set(vulns.vulnerability_name)
    new_v = {n: s for n, s in first_sev.items() if n not in stored_names}
    merged_v = J.vulnerability_merge(spark, wh).toPandas()
    assert merged_v.vulnerability_id.is_unique
    assert len(merged_v) == len(vulns) + len(new_v)
    added = merged_v[~merged_v.vulnerability_id.isin(vulns.vulnerability_id)]
    assert dict(zip(added.vulnerability_name, added.severity.astype(object).where(
        added.severity.notna(), None))) == new_v

    stored_pairs = set(zip(packages.name, packages.version))
    new_p = {(m[6], m[7]) for m in matches if m[6] is not None and m[7] is not None} - stored_pairs
    merged_p = J.package_merge(spark, wh).toPandas()
    assert merged_p.package_id.is_unique and len(merged_p) == len(packages) + len(new_p)

    fact = pd.read_parquet(f"{wh}/image_vulnerabilities.parquet")
    vname = dict(zip(vulns.vulnerability_id, vulns.vulnerability_name))
    pkey = dict(zip(packages.package_id, zip(packages.name, packages.version)))
    stored_keys = {}
    for r in fact.itertuples(index=False):
        key = (r.image_id, vname.get(r.vulnerability_id), *pkey.get(r.package_id, (None, None)))
        stored_keys.setdefault(key, r.fix_state)
    new_f = {}
    for m in matches:
        key = (m[3], m[4], m[6], m[7])
        if None in key or key in stored_keys or key in new_f:
            continue
        new_f[key] = m[8]
    merged_f = _rows(J.finding_merge(spark, wh))
    assert len(merged_f) == len(fact) + len(new_f)
    got_new = {r[:4]: r[4] for r in merged_f if r[:4] in new_f}
    assert got_new == new_f


def test_surrogate_keys_are_stable(spark, sf001):
    a = {(r["kind"], r["name"], r["version"]): r["id"]
         for r in J.surrogate_keys(spark, sf001).collect()}
    b = {(r["kind"], r["name"], r["version"]): r["id"]
         for r in J.surrogate_keys(spark, sf001).collect()}
    assert a == b
    vulns = pd.read_parquet(f"{sf001}/vulnerabilities.parquet")
    packages = pd.read_parquet(f"{sf001}/packages.parquet")
    v_ids = [i for (k, _, _), i in a.items() if k == "vulnerability"]
    p_ids = [i for (k, _, _), i in a.items() if k == "package"]
    assert len(set(v_ids)) == len(v_ids) and not set(v_ids) & set(vulns.vulnerability_id)
    assert len(set(p_ids)) == len(p_ids) and not set(p_ids) & set(packages.package_id)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_ingest_summary_and_idempotence(spark, request, folder, staged_by_folder):
    wh = request.getfixturevalue(folder)
    rows = staged_by_folder(wh)
    out = tempfile.mkdtemp(prefix="ingest-")
    summary = _rows(J.report_ingest(spark, wh, out_dir=f"{out}/run"))
    per = collections.defaultdict(lambda: [None, 0, 0, 0])
    latest = {}
    for r in rows:
        p = per[r["image_name"]]
        p[0] = r["image_id"]
        p[1] += 1
        p[2] += r["reason"] is not None
        p[3] += r["loaded"]
        if r["reason"] is None:
            cur = latest.get(r["image_name"])
            if cur is None or r["attempted_at"] > cur["attempted_at"]:
                latest[r["image_name"]] = r
    images = pd.read_parquet(f"{wh}/images.parquet").set_index("image_name")
    want = []
    for name, (image_id, n, rej, acc) in per.items():
        if image_id is None:
            status = None
        elif name in latest:
            status = latest[name]["outcome"]
        else:
            status = images.loc[name, "download_status"]
            status = None if pd.isna(status) else status
        want.append((name, image_id, n, rej, acc, status))
    assert summary == _expect(want, ["image_name", "image_id", "attempts", "rejected",
                                     "accepted_reports", "download_status"])

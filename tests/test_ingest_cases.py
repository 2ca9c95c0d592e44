"""Hand-built attempts covering every outcome and reject rule.

The images, reports and stderr texts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetscan.operators import ingest as I
from fleetscan.operators import reports
from fleetscan.sources import schemas
from fleetscan.sources.reports import decode_reports

T0 = dt.datetime(2025, 1, 2)


def _report(*matches, size=None):
    body = {"matches": [
        {"vulnerability": {"id": v, "severity": s, "fix": {"state": f}},
         "artifact": {"name": n, "version": ver} if ver is not None else {"name": n}}
        for v, s, n, ver, f in matches]}
    if size is not None:
        body["source"] = {"target": {"imageSize": size}}
    return json.dumps(body)


def _attempts(spark):
    a = _report(("CVE-1", "High", "openssl", "1.0", "fixed"),
                ("CVE-1", "High", "openssl", "1.0", "not-fixed"),
                ("CVE-1", "High", "libssl", "1.0", "fixed"),
                ("CVE-2", "high", "zlib", None, "fixed"), size=1024)
    b = _report(("CVE-1", "Critical", "openssl", "1.0", "wont-fix"))
    g = json.dumps({"matches": [{"vulnerability": {"id": "CVE-3", "fix": None},
                                 "artifact": {"name": "x", "version": "1"}}]})
    rows = [
        ("a", T0, 0, "", 0, a),
        ("a", T0, 0, "", 0, a),  # exact replay
        ("b", T0 + dt.timedelta(hours=1), 0, None, 0, b),
        ("c", T0 + dt.timedelta(hours=2), 0, None, 0, '{"matches": []}'),
        ("d", T0 + dt.timedelta(hours=3), 0, None, 0, "{}"),
        ("e", T0 + dt.timedelta(hours=4), 1, "error: manifest unknown", None, None),
        ("f", T0 + dt.timedelta(hours=5), 1, "Manifest Unknown", None, None),
        ("g", T0 + dt.timedelta(hours=6), 0, None, 0, g),
        ("h", T0 + dt.timedelta(hours=7), 0, None, 0, "{bad"),
        ("zz", T0, 0, None, 0, b),
    ]
    return spark.createDataFrame(rows, schemas.ATTEMPTS)


def _images(spark):
    rows = [(i, n, None, None, None, None, 10, None, False, "in_progress", None)
            for i, n in enumerate("abcdefgh", start=1)]
    return spark.createDataFrame(rows, schemas.IMAGES)


def test_hand_built_batch(spark):
    images = _images(spark)
    staged = I.stage_attempts(_attempts(spark), images).cache()
    reasons = {r["image_name"]: r["reason"] for r in I.rejects(staged).collect()}
    assert reasons == {"g": "bad_shape", "h": "invalid_json", "zz": "unknown_image"}

    new_images = I.apply_status(images, I.deciding_attempts(staged))
    status = {r["image_name"]: (r["download_status"], r["is_scanned"], r["image_size"])
              for r in new_images.collect()}
    assert status == {"a": ("success", True, 1024), "b": ("success", True, None),
                      "c": ("success", True, None), "d": ("scan_failed", True, None),
                      "e": ("manifest_unknown", True, None), "f": ("download_failed", True, None),
                      "g": ("in_progress", False, None), "h": ("in_progress", False, None)}

    empty_v = spark.createDataFrame([], schemas.VULNERABILITIES)
    empty_p = spark.createDataFrame([], schemas.PACKAGES)
    empty_f = spark.createDataFrame([], schemas.FINDINGS)
    empty_m = spark.createDataFrame([], schemas.SCAN_METADATA)
    matches = I.loaded_matches(staged)
    vulns = I.merge_vulnerabilities(empty_v, matches)
    assert {(r["vulnerability_name"], r["severity"]) for r in vulns.collect()} == \
        {("CVE-1", "High"), ("CVE-2", "high")}
    pkgs = I.merge_packages(empty_p, matches)
    assert {(r["name"], r["version"]) for r in pkgs.collect()} == {("openssl", "1.0"), ("libssl", "1.0")}
    facts = I.merge_findings(empty_f, matches, vulns, pkgs)
    named = {(r["image_id"], r["package_name"]): r["fix_state"]
             for r in I.findings_by_name(facts, vulns, pkgs).collect()}
    assert named == {(1, "openssl"): "fixed", (1, "libssl"): "fixed", (2, "openssl"): "wont-fix"}

    meta = I.append_scan_metadata(empty_m, staged)
    summ = {r["image_id"]: (r["total_vulnerabilities"], r["critical_count"], r["high_count"])
            for r in meta.collect()}
    assert summ == {1: (4, 0, 3), 2: (1, 1, 0), 3: (0, 0, 0)}

    occ = {r["vulnerability_name"]: r["occurrence_count"]
           for r in reports.top_vulnerabilities_by_occurrence(facts, vulns, new_images).collect()}
    assert occ["CVE-1"] == 3
    prev = reports.top_vulnerabilities_by_prevalence(facts, vulns, new_images).first()
    assert (prev["affected_images"], prev["total_scanned_images"]) == (2, 6)
    assert abs(prev["percentage"] - 33.333333) < 1e-5
    cov = reports.scan_coverage(new_images).first()
    assert (cov["scanned_images"], cov["total_images"]) == (6, 8)
    per = reports.vulnerabilities_per_image(meta, new_images).first()
    assert per["total_vulnerabilities"] == 5 and abs(per["per_scanned_image"] - 5 / 6) < 1e-9
    staged.unpersist()


def test_ratios_without_scanned_images(spark):
    images = spark.createDataFrame([], schemas.IMAGES)
    row = reports.scan_coverage(images).first()
    assert (row["scanned_images"], row["total_images"], row["percent_scanned"]) == (0, 0, None)
    meta = spark.createDataFrame([], schemas.SCAN_METADATA)
    per = reports.vulnerabilities_per_image(meta, images).first()
    assert (per["total_vulnerabilities"], per["per_scanned_image"]) == (0, None)


def test_loading_a_batch_again_adds_no_summaries(spark):
    row = (1, T0, 2, 0, 2, 0, 0, 0, 0)
    stored = spark.createDataFrame([row, row, (9, *row[1:])], schemas.SCAN_METADATA)
    images = spark.createDataFrame(
        [(i, n, None, None, None, None, None, None, False, "in_progress", None) for i, n in ((1, "a"), (2, "b"))], schemas.IMAGES)
    staged = I.stage_attempts(_attempts(spark), images)
    once = I.append_scan_metadata(stored, staged).checkpoint()
    assert once.count() == 5
    assert sorted(I.append_scan_metadata(once, staged).collect()) == sorted(once.collect())


def test_only_one_whole_json_value_is_valid(spark):
    texts = {'{"matches": []}': True, '{"matches": []}]': False, '{"matches": []}}': False, '{"matches": []} {}': False,
             '{"matches": []} x': False, '{"matches": []}, 1': False, '{"a": 1, "a": 2}': True, "": False, " null ": True}
    rows = [(str(i), T0, 0, None, 0, t) for i, t in enumerate(texts)]
    found = decode_reports(spark.createDataFrame(rows, schemas.ATTEMPTS)).collect()
    assert {list(texts)[int(r["image_name"])]: r["valid"] for r in found} == texts


def test_report_beyond_the_size_of_one_variant(spark):
    match = F.format_string(
        '{"vulnerability": {"id": "CVE-%d", "severity": "High"}, "artifact": {"name": "p", "version": "1"}, "other": "%s"}',
        "id", F.lit("x" * 10_000))
    matches = F.concat_ws(",", F.collect_list(match))
    report = F.concat(F.lit('{"matches": ['), matches, F.lit('], "source": {"target": {"imageSize": 7}}}'))
    attempts = spark.range(14_000).agg(report.alias("report_json")).select(
        F.lit("a").alias("image_name"), F.lit(T0).cast("timestamp_ntz").alias("attempted_at"), F.lit(0).alias("pull_exit_code"),
        F.lit(None).cast("string").alias("pull_stderr"), F.lit(0).alias("scan_exit_code"), "report_json")
    assert attempts.select(F.length("report_json")).first()[0] > 140_000_000
    row = decode_reports(attempts).select("valid", "match_count", "shape_ok", "image_size", F.col("matches")[13_999]).first()
    assert row[:4] == (True, 14_000, True, 7)
    assert row[4]["vulnerability_name"] == "CVE-13999"

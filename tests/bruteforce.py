"""Row-by-row Python versions of the report-loading rules, for differential tests.

They read the same Parquet files with pandas and apply the rules with the
standard ``json`` module, one attempt at a time: slow, simple and independent
of the Spark code paths (VARIANT parsing, array functions, joins).
"""

from __future__ import annotations

import json
import os

import pandas as pd

_INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def parse(text):
    """(valid, value) for a report text."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def _present_not_object(d: dict, key: str) -> bool:
    return key in d and not isinstance(d[key], dict)


def shape_ok(value) -> bool:
    if not isinstance(value, dict):
        return False
    if _present_not_object(value, "source"):
        return False
    if isinstance(value.get("source"), dict) and _present_not_object(value["source"], "target"):
        return False
    if "matches" in value and not isinstance(value["matches"], list):
        return False
    for m in value.get("matches") or []:
        if not isinstance(m, dict):
            return False
        if _present_not_object(m, "vulnerability") or _present_not_object(m, "artifact"):
            return False
        if isinstance(m.get("vulnerability"), dict) and _present_not_object(m["vulnerability"], "fix"):
            return False
    return True


def image_size(value):
    if not isinstance(value, dict):
        return None
    src = value.get("source")
    tgt = src.get("target") if isinstance(src, dict) else None
    size = tgt.get("imageSize") if isinstance(tgt, dict) else None
    if isinstance(size, int) and not isinstance(size, bool) and _INT64[0] <= size <= _INT64[1]:
        return size
    return None


def match_count(value):
    if not isinstance(value, dict):
        return None
    if "matches" not in value:
        return 0
    return len(value["matches"]) if isinstance(value["matches"], list) else None


def _leaf(d, *path):
    for key in path:
        if not isinstance(d, dict):
            return None
        d = d.get(key)
    return d if isinstance(d, str) else None


def match_rows(value):
    """(vulnerability_name, severity, package_name, package_version, fix_state) per match."""
    if not isinstance(value, dict) or not isinstance(value.get("matches"), list):
        return None
    return [(_leaf(m, "vulnerability", "id"), _leaf(m, "vulnerability", "severity"),
             _leaf(m, "artifact", "name"), _leaf(m, "artifact", "version"),
             _leaf(m, "vulnerability", "fix", "state")) for m in value["matches"]]


def outcome(row, valid, value) -> str:
    if row.pull_exit_code != 0 and not pd.isna(row.pull_exit_code):
        stderr = row.pull_stderr
        return "manifest_unknown" if isinstance(stderr, str) and "manifest unknown" in stderr \
            else "download_failed"
    if pd.isna(row.scan_exit_code) or row.scan_exit_code != 0:
        return "scan_failed"
    if row.report_json is None or (valid and not value):
        return "scan_failed"
    return "success"


def _nan_to_none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def staged(warehouse_dir: str) -> list[dict]:
    """Distinct attempts with every derived field the loader uses."""
    att = pd.read_parquet(os.path.join(warehouse_dir, "attempts.parquet"))
    names = pd.read_parquet(os.path.join(warehouse_dir, "images.parquet"),
                            columns=["image_id", "image_name"])
    ids = dict(zip(names.image_name, names.image_id))
    att = att.astype(object).where(att.notna(), None).drop_duplicates()
    out = []
    for row in att.itertuples(index=False):
        valid, value = parse(row.report_json)
        oc = outcome(row, valid, value)
        image_id = ids.get(row.image_name)
        if image_id is None:
            reason = "unknown_image"
        elif oc == "success" and not valid:
            reason = "invalid_json"
        elif oc == "success" and not shape_ok(value):
            reason = "bad_shape"
        else:
            reason = None
        out.append(dict(image_name=row.image_name, attempted_at=row.attempted_at,
                        image_id=None if image_id is None else int(image_id),
                        valid=valid, value=value, outcome=oc, reason=reason,
                        loaded=reason is None and oc == "success",
                        pull_exit_code=_nan_to_none(row.pull_exit_code),
                        report_json=row.report_json))
    return out


def loaded_matches(rows: list[dict]) -> list[tuple]:
    """(attempted_at, image_name, pos, image_id, vname, severity, pname, pver, fix) sorted."""
    out = []
    for r in rows:
        if not r["loaded"]:
            continue
        for pos, m in enumerate(match_rows(r["value"]) or []):
            out.append((r["attempted_at"], r["image_name"], pos, r["image_id"], *m))
    return sorted(out, key=lambda t: (t[0], t[1], t[2]))

"""Declared schemas of every stored table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG = _struct(
    ("image_name", _S), ("publisher", _S), ("created_at", _TS),
    ("updated_at", _TS), ("short_description", _S), ("pull_count", _L))

# The export's rows with a name, numbered in name order.
CATALOG_PAGES = _struct(("position", _L), *((f.name, f.dataType) for f in CATALOG.fields))

IMAGES = _struct(
    ("image_id", _L), ("image_name", _S), ("publisher", _S), ("created_at", _TS),
    ("updated_at", _TS), ("short_description", _S), ("pull_count", _L),
    ("image_size", _L), ("is_scanned", _B), ("download_status", _S),
    ("last_scanned", _TS))

VULNERABILITIES = _struct(
    ("vulnerability_id", _L), ("vulnerability_name", _S), ("severity", _S))

PACKAGES = _struct(("package_id", _L), ("name", _S), ("version", _S))

FINDINGS = _struct(
    ("image_id", _L), ("vulnerability_id", _L), ("package_id", _L), ("fix_state", _S))

SCAN_METADATA = _struct(
    ("image_id", _L), ("timestamp", _TS), ("total_vulnerabilities", _L),
    ("critical_count", _L), ("high_count", _L), ("medium_count", _L),
    ("low_count", _L), ("negligible_count", _L), ("unknown_count", _L))

# One summary per scan, repeated scans included, and the findings of each scan.
SCAN_HISTORY = SCAN_METADATA
SCAN_FINDINGS = _struct(
    ("image_id", _L), ("timestamp", _TS), ("vulnerability_id", _L), ("package_id", _L),
    ("fix_state", _S))

ATTEMPTS = _struct(
    ("image_name", _S), ("attempted_at", _TS), ("pull_exit_code", _I),
    ("pull_stderr", _S), ("scan_exit_code", _I), ("report_json", _S))

REJECTS = _struct(("image_name", _S), ("attempted_at", _TS), ("reason", _S))

# Stored table name -> declared schema. The catalog export is stored as
# ``image_catalog`` and the findings fact as ``image_vulnerabilities``.
TABLES: dict[str, T.StructType] = {
    "image_catalog": CATALOG,
    "catalog_pages": CATALOG_PAGES,
    "images": IMAGES,
    "vulnerabilities": VULNERABILITIES,
    "packages": PACKAGES,
    "image_vulnerabilities": FINDINGS,
    "scan_metadata": SCAN_METADATA,
    "attempts": ATTEMPTS,
    "rejects": REJECTS,
    "scan_history": SCAN_HISTORY,
    "scan_findings": SCAN_FINDINGS,
}

"""Column expressions shared by several operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity buckets a scan summary counts, with their exact spellings, in rank
# order (the scanner's own spellings; anything else only counts in totals).
SEVERITY_BUCKETS = ("Critical", "High", "Medium", "Low", "Negligible", "Unknown")

# Scan summary column holding each bucket's count.
BUCKET_COLUMNS = ("critical_count", "high_count", "medium_count", "low_count",
                  "negligible_count", "unknown_count")

# Final image states, and the pull-error text that marks a missing manifest.
SUCCESS = "success"
MANIFEST_UNKNOWN = "manifest_unknown"
DOWNLOAD_FAILED = "download_failed"
SCAN_FAILED = "scan_failed"
PENDING = "pending"
IN_PROGRESS = "in_progress"
MANIFEST_UNKNOWN_TEXT = "manifest unknown"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def week_start(ts: Column | str) -> Column:
    """Monday date of the week holding ``ts`` (weeks run Monday to Sunday).

    Computed on the date itself, so it does not depend on the session time
    zone; NULL stays NULL.
    """
    d = F.to_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def severity_rank(severity: Column | str) -> Column:
    """Rank of a severity, case-insensitive: critical 1 ... unknown 6, else 7."""
    up = F.upper(F.col(severity) if isinstance(severity, str) else severity)
    expr = F.when(up == "CRITICAL", 1)
    for rank, name in enumerate(SEVERITY_BUCKETS[1:], start=2):
        expr = expr.when(up == name.upper(), rank)
    return expr.otherwise(7).cast("int")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 to a ``timestamp_ntz`` value, zone-free."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col)


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`: a ``timestamp_ntz`` from microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def surrogate_id(kind: str, *keys: Column | str, salt: int = 0) -> Column:
    """A stable non-negative 64-bit id hashed from a natural key.

    The same key always gets the same id, whatever the batch order or split.
    ``salt`` picks an alternative hash for the rare key whose first id clashes.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(kind), F.lit(salt), *cols)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, with NULL equal only to NULL."""
    return ~a.eqNullSafe(b)

"""Word rules and small Arrow helpers shared by the text operators.

A word is a run of characters other than space and the control characters tab
to carriage return. ``bytes.split()`` without arguments splits on exactly
these bytes, and none of them occurs inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts handled together in one numpy pass hold at most so many bytes (one long text may exceed it).
CHUNK_BYTES = 4_000_000

#: Bytes of text in a bundle and behind a shard of counts or names, and the fewest of either.
BUNDLE_BYTES, SHARD_BYTES, LEAST_PARTS = 4_000_000, 32_000_000, 64

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """The texts of a string column; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def chunks(sizes: list[int], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive items whose sizes add up to ``limit`` at most, single larger items alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def arrow_map(frame: DataFrame, columns: list[str], schema: str,
              rows: Callable[[pa.RecordBatch], dict[str, object] | None]) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``columns``; it returns the output columns or None."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := rows(batch)) is not None:
                yield pa.RecordBatch.from_pydict(out)

    return frame.select(*columns).mapInArrow(run, schema)


def mix64(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """An order-sensitive 64-bit hash of pairs of 64-bit values."""
    with np.errstate(over="ignore"):
        x = (a ^ (a >> _SHIFT)) * _MULTIPLIER + b
        x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> _SHIFT)


def count_parts(docs: DataFrame, size: int, least: int = LEAST_PARTS) -> int:
    """How many parts of ``size`` bytes the texts make, ``least`` at least."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(least, -(-total // size))


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts distinct ``keys`` by shard, the shards that have any, and where each begins."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, *np.unique(shard[order], return_index=True)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of 64 bits, compressed byte by byte of their positions, most of which are zero."""
    return zstandard.compress(numbers.astype("<i8").reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<i8")

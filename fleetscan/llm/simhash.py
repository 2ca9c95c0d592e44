"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit b is set when it is set in over half of the
hashes of the document's word shingles. Documents whose fingerprints differ in
a few bits are near copies.

Finding all close pairs uses the generalised pigeonhole principle. The bits are
split into groups, correlated bits together. When thresholds t_i satisfy
``sum(t_i + 1) = distance + 1``, two fingerprints within ``distance`` agree up
to t_i bits in at least one group i. A dynamic programme over the groups picks
the thresholds with the fewest expected candidates and probes, from bit
statistics of all fingerprints. Candidates then meet in buckets and are
verified on all 64 bits.

Only links that connect something leave a bucket (a spanning forest), so a
group of n near copies gives about n links and not n squared. Buckets above
``BLOCK`` rows are split into blocks that meet pair by pair, each in its own
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.components import connected_components
from fleetscan.llm.text import arrow_map, read_table, utf8
from fleetscan.session import checkpoint_root

BITS = 64
#: Rows of one bucket that a task compares at once.
BLOCK = 4096
#: A comparison costs this part of sending one row.
COMPARE_COST = 0.01
#: Shingles hashed at once.
SHINGLES = 200_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``shingle`` words, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    width = min(shingle, len(words))
    begin, end = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(begin), SHINGLES):
        part = range(at, min(at + SHINGLES, len(begin)))
        hashes = np.fromiter((digest(joined[begin[i]:end[i]], 42) for i in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(begin), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each document."""
    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        found = np.array([fingerprint(x, shingle) for x in utf8(batch.column("text"))], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)}

    return arrow_map(docs, ["doc_id", "text"], "doc_id long, fingerprint long", rows)


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.float32)


def bit_statistics(marks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set (64 x 64)."""
    cells = np.arange(BITS * BITS + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bit_matrix(batch.column(0).to_numpy(zero_copy_only=False))
            both, n = both + bits.T @ bits, n + len(bits)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": np.append(both.ravel(), n).astype(np.int64)})

    sums = marks.select("fingerprint").mapInArrow(partial, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for cell, n in sums.collect():
        found[cell] = n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    share = both / max(n, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    related = np.abs((share - np.outer(ones, ones)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _within(differ: np.ndarray, distance: int) -> np.ndarray:
    """Chance that at most t of independent bits differ, for t = 0 to ``distance``."""
    exactly = np.zeros(distance + 1)
    exactly[0] = 1
    for p in differ:
        exactly[1:] = exactly[1:] * (1 - p) + exactly[:-1] * p
        exactly[0] *= 1 - p
    return np.cumsum(exactly)


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, cheapest by expected probes and candidates."""
    ones = np.diag(both) / max(n, 1)
    differ = 2 * ones * (1 - ones)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, distance + 2):
        # table[s]: lowest cost with sum(t_i + 1) = s over the groups so far.
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(n, both, parts):
            near, then = _within(differ[bits], distance), {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, distance - used + 1):
                    probes = sum(comb(len(bits), d) for d in range(t + 1))
                    more = n * probes + COMPARE_COST * n * n * near[t] * max(1, probes) / 2 if t >= 0 else 0.0
                    key = used + t + 1
                    if key not in then or cost + more < then[key][0]:
                        then[key] = (cost + more, chosen + [(bits, t)] * (t >= 0))
            table = then
        if best is None or table[distance + 1][0] < best[0]:
            best = table[distance + 1]
    return best[1]


def _masks(bits: list[int], threshold: int) -> np.ndarray:
    """XOR masks that change up to ``threshold`` of the bits, the empty one first."""
    return np.array([sum(1 << b for b in some) for d in range(threshold + 1) for some in combinations(bits, d)],
                    np.uint64)


def _keys(marks: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row for each fingerprint, bit group and value within the group's threshold."""
    groups = [(np.uint64(sum(1 << b for b in bits)), _masks(bits, t)) for bits, t in plan]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, (kept, masks) in enumerate(groups):
                step = max(1, 500_000 // len(masks))
                for at in range(0, len(all_values), step):
                    values = all_values[at:at + step]
                    keys = ((values & kept)[:, None] ^ masks).ravel()
                    yield pa.RecordBatch.from_pydict({
                        "part": np.full(len(keys), part, np.int32), "key": keys.view(np.int64),
                        "fingerprint": np.repeat(values, len(masks)).view(np.int64),
                        "own": np.tile(np.arange(len(masks)) == 0, len(values))})

    return marks.select("fingerprint").mapInArrow(run, "part int, key long, fingerprint long, own boolean")


def _forest(values: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the close pairs of one bucket connect. A pair needs one row in its own bucket."""
    left, a, b = np.arange(len(values)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            close = np.bitwise_count(values[left] ^ values[i]) <= distance
            if not own[i]:
                close &= own[left]
            if close.any():
                found = left[close]
                a.append(np.full(len(found), values[i]))
                b.append(values[found])
                queue.extend(found.tolist())
                left = left[~close]
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def _link_sorted(bucket: np.ndarray, values: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links in rows that are sorted by bucket: small buckets row against row, large ones by their forest."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(starts, len(bucket)))
    a, b = [], []
    small = np.repeat(sizes <= 48, sizes)
    rows = np.flatnonzero(small & (np.repeat(sizes, sizes) > 1))
    last = np.repeat(starts + sizes, sizes)
    step = 1
    while len(rows := rows[rows + step < last[rows]]):
        x, y = values[rows], values[rows + step]
        close = (np.bitwise_count(x ^ y) <= distance) & (own[rows] | own[rows + step]) & (x != y)
        a.append(x[close])
        b.append(y[close])
        step += 1
    for k in np.flatnonzero(sizes > 48):
        rows = slice(starts[k], starts[k] + sizes[k])
        x, y = _forest(values[rows], own[rows], distance)
        a.append(x)
        b.append(y)
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def close_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``distance`` bits."""
    n, both = bit_statistics(marks)
    keys = _keys(marks, plan_probes(n, both, distance))
    crowded = keys.groupBy("part", "key").count().filter(F.col("count") > BLOCK).select(
        "part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = keys.join(crowded, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(F.xxhash64("part", "key", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
                         "fingerprint", "own")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            now = [batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64),
                   batch.column(2).to_numpy(zero_copy_only=False).astype(bool)]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                a, b = _link_sorted(*(x[:whole] for x in held), distance)
                held = [x[whole:] for x in held]
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})
        if held is not None and len(held[0]):
            a, b = _link_sorted(*held, distance)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest doc_id in the group. Letters A-Z
    are lower-cased first. A text of fewer than ``shingle`` words is one
    shingle; a null, empty or blank text has fingerprint zero and is linked
    like any other. Rows without a doc_id get the group of their fingerprint
    but never name one, so component_id is null where a group has no id at
    all. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle).checkpoint()
    marks = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(close_links(marks, distance))
    named = marks.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.select("fingerprint", "component").join(lowest, "component")
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)

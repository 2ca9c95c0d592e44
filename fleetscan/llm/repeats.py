"""Removing long passages that earlier documents hold already.

A window is ``width`` consecutive words. A word goes when some window over it
also occurs in a document with a smaller doc_id.

Windows are compared by recompression. Words get 64-bit names by content, and
in two rounds neighbouring symbols merge into a new one when the first falls in
the left and the second in the right half of a partition of all names. Equal
words never merge, so a run keeps its single symbols. Whether two symbols merge
depends on their names alone; equal passages therefore break into the same
symbols except within two words of their ends, wherever they stand. No symbol is
longer than four words, so each window has symbol borders well inside it. It is
filed under the border whose surrounding words have the smallest name: windows
over the same words always land under the same name, and neighbouring windows
mostly share one.

Texts are dealt into bundles and names into shards by a hash. First each bundle
asks the shards which of its group names other documents hold too; most are held
by one document only. Only for the others it then sends its windows, each once
with its smallest doc_id, so a passage in many documents costs a row for each
bundle. Two independent 64-bit names of whole windows decide; both must be equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.text import BUNDLE_BYTES, SHARD_BYTES, by_shard, chunks, count_parts, mix64, pack, read_table, unpack, utf8

#: Words on either side of a border that name it. Borders hold for equal text from two words inside it.
AROUND = 3
#: Longest symbol after two rounds.
LONGEST = 4
#: Group names are sent without their lowest bits. Names that fall together only cause needless questions.
DROPPED_BITS = np.uint64(16)
_LAST = np.uint64(2**64 - 1)


def run_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of ``length`` symbols, built from runs of 1, 2, 4, ... symbols."""
    found, covered, power, span = None, 0, names, 1
    while True:
        if length & span:
            part = power[covered:]
            size = min(len(part), len(found)) if found is not None else len(part)
            found = part if found is None else mix64(found[:size], part[:size])
            covered += span
        span *= 2
        if span > length:
            return found[:max(0, len(names) - length + 1)]
        power = mix64(power[:-span // 2], power[span // 2:]) if len(power) > span // 2 else power[:0]


def symbol_borders(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where a symbol starts after two rounds of pair merging; ``begins`` marks texts' first words."""
    at = np.arange(len(names))
    for seed in (np.uint64(1), np.uint64(2)):
        left = mix64(names, seed) & np.uint64(1) == 0
        merged = np.append(False, left[:-1] & ~left[1:]) & ~begins[at]
        first = np.flatnonzero(~merged)
        pairs = np.append(merged[1:], False)[first]
        joined = names[first]
        joined[pairs] = mix64(joined[pairs], names[first[pairs] + 1])
        names, at = joined, at[first]
    borders = np.zeros(len(begins), bool)
    borders[at] = True
    return borders


def group_windows(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Window groups of texts: text number, first window, number of windows, group name, and both names of all windows."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words])
    total = int(sizes.sum())
    digests = b"".join([xxhash.xxh3_128_digest(x) for w in words for x in w])
    names, others = np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)
    starts = np.cumsum(sizes) - sizes
    begins = np.zeros(total, bool)
    begins[starts[sizes > 0]] = True
    if total < width:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty((0, 2), np.uint64))
    # around[p] names the words on both sides of the border before word p.
    around = np.full(total, _LAST)
    inner = run_names(names, 2 * AROUND)
    around[AROUND:AROUND + len(inner)] = inner
    around[~symbol_borders(names, begins)] = _LAST
    count = total - width + 1
    group = around[AROUND:AROUND + count].copy()
    for p in range(AROUND + 1, width - AROUND + 1):
        np.minimum(group, around[p:p + count] if p + count <= total else np.append(around[p:], _LAST), out=group)
    text = np.repeat(np.arange(len(texts)), sizes)
    whole = text[:count] == text[width - 1:]
    window = np.flatnonzero(whole)
    own = np.stack([run_names(x, width)[window] for x in (names, others)], 1)
    group, text = group[window], text[window]
    new = np.append(True, (group[1:] != group[:-1]) | (text[1:] != text[:-1]))[:len(window)]
    first = np.flatnonzero(new)
    return text[first], window[first] - starts[text[first]], np.diff(np.append(first, len(window))), group[first], own


@dataclass
class Groups:
    """Window groups of a bundle of texts, and the distinct group names with whether two documents of the bundle share each."""

    doc: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    windows: np.ndarray
    names: np.ndarray
    name_of: np.ndarray
    several: np.ndarray


def bundle_groups(ids: np.ndarray, texts: list[bytes], width: int) -> Groups:
    texts = texts or [b""]
    found = [(part.start, group_windows(texts[part], width)) for part in chunks([len(t) for t in texts])]
    text = np.concatenate([start + x[0] for start, x in found])
    first, count, name, windows = (np.concatenate([x[i] for _, x in found]) for i in (1, 2, 3, 4))
    names, name_of = np.unique(name >> DROPPED_BITS, return_inverse=True)
    doc = ids[text]
    least, most = extremes(name_of, doc, len(names))
    return Groups(doc, text, first, count, windows, names, name_of, least < most)


def extremes(at: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest of the values at each of ``size`` places."""
    least, most = np.full(size, np.iinfo(np.int64).max), np.full(size, np.iinfo(np.int64).min)
    np.minimum.at(least, at, values)
    np.maximum.at(most, at, values)
    return least, most


def distinct_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of two columns in ascending order, and the place of every row among them."""
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    ordered = pairs[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(1))[:len(pairs)]
    at = np.empty(len(pairs), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], at


@dataclass
class Windows:
    """Windows of a bundle in groups that several documents share, and the distinct ones with their smallest doc_id."""

    doc: np.ndarray
    text: np.ndarray
    place: np.ndarray
    names: np.ndarray
    name_of: np.ndarray
    least: np.ndarray


def shared_windows(groups: Groups, shared: np.ndarray) -> Windows:
    chosen = shared[groups.name_of]
    row = np.repeat(np.arange(len(groups.count)), groups.count)
    place = groups.first[row] + np.arange(len(row)) - (np.cumsum(groups.count) - groups.count)[row]
    kept = chosen[row]
    names, name_of = distinct_pairs(groups.windows[kept])
    doc = groups.doc[row[kept]]
    return Windows(doc, groups.text[row[kept]], place[kept], names, name_of, extremes(name_of, doc, len(names))[0])


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(data: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=size).astype(bool)


def _steps(keys: np.ndarray) -> bytes:
    """Ascending keys, as steps from each to the next."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data).view(np.uint64))


def _answered(answers: pa.Table, step: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """The shards' answers of one step, in the order of the keys that were asked for."""
    order, _, begins = by_shard(keys, shards)
    found = np.zeros(len(keys), bool)
    rows = answers.filter(pc.equal(answers["step"], step)).sort_by("shard")["found"].to_pylist()
    for data, a, b in zip(rows, begins, np.append(begins, len(keys))[1:], strict=True):
        found[order[a:b]] = _flags(data, b - a)
    return found


def without_repeats(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop the words of each text that lie in windows which documents with smaller ids hold.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that
    stay, joined by single spaces. Windows are judged on the texts as given, not
    on what is left of them. A null or blank text has no words. Rows without a
    doc_id keep all words and are no earlier copy of anything. A doc_id stands
    for one text: its repeated rows are no copies of each other. Other columns are ignored.
    """
    if width < 2 * AROUND + LONGEST - 1:
        raise ValueError(f"windows need at least {2 * AROUND + LONGEST - 1} words")
    bundles, shards = count_parts(docs, BUNDLE_BYTES), count_parts(docs, SHARD_BYTES)
    # All rows of a doc_id share a bundle, so names in two bundles belong to two documents.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    bundled = docs.select("doc_id", "text", F.pmod(key, F.lit(bundles)).alias("bundle"))

    def groups_of(table: pa.Table) -> Groups:
        known = table.filter(pc.is_valid(table["doc_id"]))
        return bundle_groups(known["doc_id"].to_numpy(), utf8(known["text"]), width)

    def ask_groups(table: pa.Table) -> pa.Table:
        groups = groups_of(table)
        order, found, begins = by_shard(groups.names, shards)
        parts = [order[a:b] for a, b in zip(begins, np.append(begins, len(order))[1:])]
        return pa.table({"shard": found, "bundle": np.full(len(found), table["bundle"][0].as_py(), np.int64),
                         "names": pa.array([_steps(groups.names[x]) for x in parts], pa.binary()),
                         "several": pa.array([_bits(groups.several[x]) for x in parts], pa.binary())})

    def find_groups(asked: pa.Table) -> pa.Table:
        names = [_keys(x) for x in asked["names"].to_pylist()]
        several = np.concatenate([_flags(x, len(n)) for x, n in zip(asked["several"].to_pylist(), names)])
        _, at, n = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        shared = n > 1
        shared[at[several]] = True
        return answer(asked, 1, shared[at], names)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        groups = groups_of(table)
        windows = shared_windows(groups, _answered(answers, 1, groups.names, shards))
        order, found, begins = by_shard(windows.names[:, 0], shards)
        parts = [order[a:b] for a, b in zip(begins, np.append(begins, len(order))[1:])]
        return pa.table({"shard": found, "bundle": np.full(len(found), table["bundle"][0].as_py(), np.int64),
                         "names": pa.array([_steps(windows.names[x, 0]) for x in parts], pa.binary()),
                         "others": pa.array([windows.names[x, 1].tobytes() for x in parts], pa.binary()),
                         "least": pa.array([pack(windows.least[x]) for x in parts], pa.binary())})

    def find_windows(asked: pa.Table) -> pa.Table:
        names = [_keys(x) for x in asked["names"].to_pylist()]
        others = np.frombuffer(b"".join(asked["others"].to_pylist()), np.uint64)
        least = np.concatenate([unpack(x) for x in asked["least"].to_pylist()])
        distinct, at = distinct_pairs(np.stack([np.concatenate(names), others], 1))
        return answer(asked, 2, extremes(at, least, len(distinct))[0][at] < least, names)

    def answer(asked: pa.Table, step: int, flags: np.ndarray, names: list[np.ndarray]) -> pa.Table:
        parts = np.split(flags, np.cumsum([len(x) for x in names])[:-1])
        return pa.table({"shard": asked["shard"], "bundle": asked["bundle"], "step": np.full(len(parts), step, np.int64),
                         "found": pa.array([_bits(x) for x in parts], pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        groups = groups_of(table)
        windows = shared_windows(groups, _answered(answers, 1, groups.names, shards))
        elsewhere = _answered(answers, 2, windows.names[:, 0], shards)
        repeated = elsewhere[windows.name_of] | (windows.doc > windows.least[windows.name_of])
        # Rows without a doc_id were left out of the numbering of texts.
        row = np.flatnonzero(table["doc_id"].is_valid().to_numpy())[windows.text[repeated]]
        texts, place = [t.split() for t in utf8(table["text"])], windows.place[repeated]
        starts = np.cumsum([0, *map(len, texts)])
        change = np.zeros(starts[-1] + 1, np.int64)
        np.add.at(change, starts[row] + place, 1)
        np.add.at(change, starts[row] + place + width, -1)
        stays = np.cumsum(change) == 0
        kept = [[texts[i][j] for j in np.flatnonzero(stays[a:b])] for i, (a, b) in enumerate(zip(starts, starts[1:]))]
        sizes = np.array([len(x) for x in kept], np.int64)
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(starts), "n_removed": np.diff(starts) - sizes,
                         "kept": pa.array([b" ".join(x) for x in kept], pa.binary()).cast(pa.string())})

    texts, answers = bundled.groupBy("bundle"), "shard long, bundle long, step long, found binary"
    groups = texts.applyInArrow(ask_groups, "shard long, bundle long, names binary, several binary").groupBy("shard").applyInArrow(
        find_groups, answers)
    windows = texts.cogroup(groups.groupBy("bundle")).applyInArrow(
        ask_windows, "shard long, bundle long, names binary, others binary, least binary").groupBy("shard").applyInArrow(
        find_windows, answers)
    return texts.cogroup(groups.union(windows).groupBy("bundle")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def without_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without 13-word windows of earlier ones, with a digest of the words that stay."""
    found = without_repeats(read_table(spark, folder, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

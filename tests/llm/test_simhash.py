"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from fleetscan.llm.simhash import close_links, near_duplicates, plan_probes


def plain_fingerprint(text: str | None, width: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks: list[int], distance: int) -> list[int]:
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "ONE two", "É b c", "a " * 5000]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 200))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()}
    marks = [plain_fingerprint(t, 4) for t in texts]
    groups = plain_groups(marks, 4)
    assert got == {i: (f"{m:016x}", g) for i, (m, g) in enumerate(zip(marks, groups))}


def test_links_connect_all_close_pairs_for_any_distance(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 30, np.uint64)
    marks = [int(c) for c in centres]
    for c in centres.tolist():
        for _ in range(60):  # a crowded bucket for each centre
            marks.append(c ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)))
    marks = sorted(set(marks))
    frame = spark.createDataFrame([(int(np.uint64(m).view(np.int64)),) for m in marks], "fingerprint long")
    for distance in (0, 2, 5):
        at = {int(np.uint64(m).view(np.int64)): i for i, m in enumerate(marks)}
        group = list(range(len(marks)))
        for a, b in close_links(frame, distance).collect():
            assert (marks[at[a]] ^ marks[at[b]]).bit_count() <= distance
            old, new = max(group[at[a]], group[at[b]]), min(group[at[a]], group[at[b]])
            group = [new if g == old else g for g in group]
        assert group == plain_groups(marks, distance)


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 250.0)
    np.fill_diagonal(both, 500.0)
    for n, distance in ((1000, 4), (10**9, 4), (10**6, 7)):
        plan = plan_probes(n, both, distance)
        assert sum(t + 1 for _, t in plan) == distance + 1
        bits = [b for group, _ in plan for b in group]
        assert len(bits) == len(set(bits))


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "x y z")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]

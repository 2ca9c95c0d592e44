"""Removal of shared lines against a step-by-step version and SQL."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fleetscan.llm import line_runs
from fleetscan.llm.line_runs import WITHOUT_SHARED_LINES_SQL, LineRuns, without_shared_lines, without_shared_lines_query
from tests.llm.sql import assert_equals_sql

SCHEMA = "doc_id long, text string, line string, n_lines int"


def plain(rows: list[tuple], min_docs: int, min_chars: int) -> list[tuple]:
    upper = {c: c + 32 for c in range(65, 91)}

    def key(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(upper)

    held = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(-1 if i is None else i)
    shared = {k: max(ids) for k, ids in held.items() if len(k) >= min_chars and len(ids) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) in (i, -1 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("min_docs,batches,frequent", [(3, 1, 50_000), (3, 5, 20), (2, 4, 20), (40, 3, 20)])
def test_equal_to_plain_version(spark, monkeypatch, min_docs, batches, frequent):
    monkeypatch.setattr(line_runs, "FREQUENT", frequent)
    rng = random.Random(min_docs * 10 + batches)
    pool = ["x" * 9, "y" * 10, " Shared Line ", "éèêëéèêëé", "ÉÈÊËéèêëéé", "漢字" * 5, "", " ", "all rights reserved\r", "K" * 11]
    pool += [f"line number {i}" for i in range(60)]
    vary = [str, str.upper, lambda x: f"\t{x} \v", lambda x: x + " "]
    rows = [(i, "\n".join(rng.choice(vary)(rng.choice(pool)) for _ in range(rng.randint(1, 9)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "\n\n"), (7, rows[7][1]), (7, "all rights reserved\nline number 3"),
             (None, "all rights reserved\nline number 4"), (None, None), (303, "shared line\n" * 50_000)]
    rows += [(None, "only rows without id\nhold this line")] * 50
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = without_shared_lines(docs, min_docs, min_chars=10, batches=batches).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows, min_docs, 10)


def test_runs_hold_each_line_once(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        rows = [(batch * 10 + i, bytes([line])) for i in range(3) for line in range(batch, batch + 4)]
        runs.add(spark.createDataFrame(rows, "doc_id long, line binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    lines = [r.line[0] for r in runs._lines().collect()]
    assert sorted(lines) == list(range(8))
    assert {r.line[0]: r.last_doc for r in runs.shared(7).collect()} == {2: 22, 3: 32, 4: 42, 5: 42}


def test_empty_table(spark):
    assert without_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_equals_sql(spark, sf001):
    assert_equals_sql(without_shared_lines_query(spark, sf001), WITHOUT_SHARED_LINES_SQL, sf001, "documents")

"""Streaming loads: several arrival files, a stop and a restart, equal one batch load."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetscan.plans import ingest as J
from fleetscan.sources.tables import read_tables
from fleetscan.streaming import outcome_stream
from tests.compare import rows_of

TABLES = ("images", "vulnerabilities", "packages", "image_vulnerabilities", "scan_metadata", "rejects")


def _land(warehouse: str, landing: str, parts: int) -> list[str]:
    """Split the attempts into ``parts`` arrival files, shuffled out of time order,
    with the last file replaying rows of the first."""
    table = pq.read_table(f"{warehouse}/attempts.parquet")
    order = np.random.default_rng(7).permutation(table.num_rows)
    chunks = [table.take(order[i::parts]) for i in range(parts)]
    chunks.append(chunks[0].slice(0, 5))
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{landing}/attempts-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _tables(spark, folder):
    return [rows_of(t.toPandas()) for t in read_tables(spark, folder, *TABLES)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batches_loaded_one_by_one_equal_one_load(spark, request, folder):
    wh, scratch = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="split-")
    attempts = pq.read_table(f"{wh}/attempts.parquet").sort_by([("attempted_at", "descending")])
    # The newest attempts come first, and some come twice.
    half = attempts.num_rows // 2
    for i, part in enumerate((attempts.slice(0, half), attempts.slice(half - 5))):
        pq.write_table(part, f"{scratch}/part-{i}.parquet")
        J.report_ingest(spark, wh if i == 0 else f"{scratch}/split", f"{scratch}/split", f"{scratch}/part-{i}.parquet")
    J.report_ingest(spark, wh, f"{scratch}/whole")
    wanted = _tables(spark, f"{scratch}/whole")
    for name, got, want in zip(TABLES, _tables(spark, f"{scratch}/split"), wanted):
        assert got == want, name

    # Loading again changes nothing, also when the earlier loads are final.
    J.close_loads(spark, f"{scratch}/split")
    J.report_ingest(spark, f"{scratch}/split", f"{scratch}/split", f"{scratch}/part-1.parquet")
    assert _tables(spark, f"{scratch}/split")[:5] == wanted[:5]


def test_outcome_stream_counts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="outcomes-")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(sf001, landing, 3)
    out = f"{scratch}/out"
    outcome_stream.run_outcome_stream(spark, landing, out, f"{scratch}/ckpt",
                                      max_files_per_trigger=1)
    got = {r["outcome"]: (r["attempts"], r["images"], r["first_attempt"], r["last_attempt"])
           for r in outcome_stream.current_outcomes(spark, out).collect()}
    distinct = J.outcome_classify(spark, sf001).toPandas()
    want = {}
    for oc, grp in distinct.groupby("download_status"):
        want[oc] = (len(grp), grp.image_name.nunique(), grp.attempted_at.min().to_pydatetime(),
                    grp.attempted_at.max().to_pydatetime())
    assert got == want

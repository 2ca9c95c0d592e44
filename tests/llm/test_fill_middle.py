"""Fill-in-the-middle texts against a step-by-step version, SQL, and the restored texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscan.llm.fill_middle import FILL_IN_MIDDLE_SQL, WaveletMatrix, fill_in_middle, fill_in_middle_query, original_text
from tests.llm.sql import assert_equals_sql

UNITS = {"word": "[A-Za-z]+|[^A-Za-z]", "line": "[^\n]*\n|[^\n]+$", "character": r"[\s\S]"}
SCHEMA = "doc_id long, text string, form int, n string"


def plain(doc_id: int | None, text: str | None, unit: str) -> tuple:
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", UNITS)
def test_equal_to_plain_version(spark, unit):
    rng = random.Random(unit)
    texts = ["".join(rng.choice("abZ  \n.<>PSMé漢🙂") for _ in range(rng.randint(0, 90))) for _ in range(600)]
    texts += [None, "", "\n", "a", "<", "x<M>y", "ends in <S", "abc" * 70_000, "word \n" * 30_000, "A" * 64, "." * 64]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)] + [(None, "no id here", 1, ""), (3, texts[3], 3, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fill_in_middle(docs, unit)
    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=repr) == sorted((plain(i, t, unit) for i, t, *_ in rows), key=repr)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}
    restored = found.select("doc_id", original_text(F.col("text"), F.col("form"))).collect()
    assert sorted(map(tuple, restored), key=repr) == sorted(((i, t or "") for i, t, *_ in rows), key=repr)


def test_empty_table_and_unknown_unit(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fill_in_middle(none).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(none, "page")


def test_query_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_equals_sql(fill_in_middle_query(spark, folder), FILL_IN_MIDDLE_SQL, folder, "documents")


def test_ranks():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols), np.arange(1001)
    for symbol in range(4):
        assert matrix.rank(symbol, places).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]

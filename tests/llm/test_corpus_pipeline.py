"""The stages together on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from fleetscan.llm.decontamination import find_leaks
from fleetscan.llm.text import read_table


def test_stages_take_effect(spark, sf001):
    docs, folder = read_table(spark, sf001, "documents"), sf001
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, docs, folder).checkpoint()
        assert now.columns == docs.columns
        counts.append(now.count())
        if name == "benchmark_leaks":
            assert find_leaks(docs, read_table(spark, folder, "benchmark")).count() > 0
            assert find_leaks(now, read_table(spark, folder, "benchmark")).count() == 0
        if name == "personal_data":
            assert now.filter("text LIKE '%[EMAIL]%'").count() > 0 == now.filter("text LIKE '%@%.example.%'").count()
        docs = now
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]
    assert corpus_pipeline.run(spark, folder).count() == counts[5]


def test_empty_tables(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_with_null_and_repeated_ids(spark, sf001):
    # Made-up documents; the leak is a benchmark item.
    leak = read_table(spark, sf001, "benchmark").filter("length(text) > 100").first()["text"]
    copied, other = " ".join(f"copied{i}" for i in range(60)), " ".join(f"other{i}" for i in range(60))
    rows = [(1, copied), (1, copied), (None, copied), (None, other), (1, f"own words {leak}"), (None, leak), (2, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_near_copies(spark, docs, sf001)
    assert sorted(r.text for r in once.collect()) == sorted({text for _, text in rows})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted([*rows[:4], rows[6]], key=repr)


def test_order_of_rows_does_not_matter(spark, sf001):
    # Made-up documents: three copies with different ids, and one of them twice.
    copied = " ".join(f"copied{i}" for i in range(60))
    rows = [(7, copied), (3, copied), (None, copied), (3, copied), (5, "alone")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        assert sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, sf001).collect())) == [(3, copied), (5, "alone")]

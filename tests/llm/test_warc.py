"""Archives read back as they were written."""

from __future__ import annotations

import base64
import glob
import hashlib
import random

import pytest
import zstandard

from fleetscan.llm.warc import DICTIONARY_FRAME, read_archives, write_archives


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_round_trip(spark, tmp_path, min_bytes):
    rng = random.Random(1)
    bodies = ["", None, "é", "<p>\r\n\r\nWARC/1.1</p>", "x" * 300_000] + [
        "<html>" + "".join(rng.choice("abc <>\n") for _ in range(rng.randint(0, 3000))) for _ in range(40)]
    rows = [(i, rng.choice([None, f"http://a.example/{i} b\n"]), rng.choice(bodies), "x") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    files = write_archives(pages.repartition(4), str(tmp_path), min_bytes)
    got = {r.page_id: r for r in read_archives(files, str(tmp_path)).collect()}
    assert sum(r.records for r in files.collect()) == len(got) == len(rows)
    first: dict[bytes, int] = {}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        r, seen = got[page_id], first.setdefault(payload, page_id)
        repeats = seen != page_id and len(payload) >= min_bytes
        assert r.refers_to == (seen if repeats else None)
        assert r.record_type == ("revisit" if repeats else "response")
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload is None if repeats else bytes(r.payload) == payload


def test_any_record_opens_alone(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"<p>{'text ' * i}</p>") for i in range(200)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path))
    path, = glob.glob(f"{tmp_path}/*.warc.zst")
    with open(path, "rb") as f:
        data = f.read()
    assert int.from_bytes(data[:4], "little") == DICTIONARY_FRAME
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).decompressobj()
    record = reader.decompress(data[8 + size:])
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and reader.unused_data


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path)), str(tmp_path)).collect() == []


def test_repeated_page_ids_keep_their_own_payloads(spark, tmp_path):
    rows = [(1, "http://a", "same"), (2, "http://b", "same"), (2, "http://b", "only here")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    got = {(r.page_id, r.payload and bytes(r.payload), r.refers_to) for r in read_archives(files, str(tmp_path)).collect()}
    assert got == {(1, b"same", None), (2, None, 1), (2, b"only here", None)}


def test_rows_without_page_id_are_archived(spark, tmp_path):
    rows = [(7, "http://a", "same"), (None, "http://b", "same"), (None, None, "alone"), (None, "http://c", "alone")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    got = [(r.page_id, r.payload and bytes(r.payload), r.refers_to) for r in read_archives(files, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted([(7, b"same", None), (None, None, 7), (None, b"alone", None), (None, b"alone", None)], key=repr)

"""WARC archives with dictionary-compressed records.

Each archive begins with a skippable Zstandard frame that holds a dictionary
made from its own records; every record then is a Zstandard frame of its own,
so a reader can start at any record's offset. Pages whose payload was archived
before become revisit records that name the first page and carry no payload.

Every task writes the pages of its partition to a new file under the output
folder and reports it. Only reported files are read back, so the leftovers of
a lost or repeated task do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.llm.text import arrow_map, read_table, utf8
from fleetscan.session import new_run_dir

#: Magic number of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Dictionary size, and how many bytes of a file's first records it is made from.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 * 1024, 4_000_000
LEVEL = 6
#: A new file begins after so many bytes of payload.
FILE_BYTES = 256_000_000
END = b"\r\n"


def _store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    uri = re.sub("^file:/(?!//)", "file:///", folder) if ":" in folder else f"file://{folder}"
    return pyarrow.fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | str) -> str:
    """The name of a page's record: from its id, or from its digest where it has none."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'page/{page}').urn}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit without."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    digest = payload_digest(payload)
    name = digest if page_id is None else page_id
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:page:{name}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(name)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(refers_to)}", f"X-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(lines).encode() + 2 * END + block + 2 * END


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = record.partition(2 * END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(2 * END)
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=LEVEL)
    except zstandard.ZstdError:  # too few or too small records to train on: take them as they are
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:] or END, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    """Writes records to one archive; the first ones wait until there is enough for a dictionary."""

    def __init__(self, file: io.IOBase):
        self.file, self.waiting, self.compressor, self.written = file, [], None, 0

    def add(self, record: bytes) -> None:
        self.written += len(record)
        if self.compressor:
            self.file.write(self.compressor.compress(record))
        else:
            self.waiting.append(record)
            if self.written >= SAMPLE_BYTES:
                self.flush()

    def flush(self) -> None:
        if self.compressor is None:
            found = _dictionary([r[:128 * 1024] for r in self.waiting])
            data = found.as_bytes()
            self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=found)
            for record in self.waiting:
                self.file.write(self.compressor.compress(record))
            self.waiting = []


def read_archive(file: io.IOBase) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    decompressor, left = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size))), b""
    while left or (left := file.read(1 << 20)):
        one, parts = decompressor.decompressobj(), []
        while not one.eof:
            if not left and not (left := file.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(one.decompress(left))
            left = one.unused_data if one.eof else b""
        yield b"".join(parts)


def _payload() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a smaller page_id has too; a null page_id comes last."""
    marks = pages.filter(F.octet_length(_payload()) >= min_bytes).select("page_id", F.sha2(_payload(), 256).alias("digest"))
    firsts = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return marks.join(firsts.drop("n"), "digest").filter("page_id > refers_to OR page_id IS NULL AND refers_to IS NOT NULL").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, out_dir: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as WARC archives; returns ``path`` and ``records`` of each file.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest page_id is archived whole and the others revisit it. A null
    html is an empty payload; a null url becomes ``urn:page:<id>``. A row with a
    null page_id can't be referred to, but it revisits a page that has an id and the
    same payload. Repeated rows are archived each. Other columns are ignored. ``out_dir`` must be storage that all executors share.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(out_dir)
        store.create_dir(folder, recursive=True)
        path = writer = file = None
        records = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(),
                                                     utf8(batch.column("html")), batch.column("refers_to").to_pylist()):
                if writer is None:
                    path, records = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
                    file = store.open_output_stream(path, compression=None)
                    writer = ArchiveWriter(file)
                writer.add(make_record(page_id, url, html, refers_to, date))
                records += 1
                if writer.written >= FILE_BYTES:
                    writer.flush()
                    file.close()
                    writer = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if writer:
            writer.flush()
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    known = pages.select("page_id", "url", "html")
    # Rows of one page_id can have different payloads.
    copies = first_copies(known, min_bytes).withColumnsRenamed({"page_id": "copy_id", "digest": "copy_digest"})
    same = F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    linked = known.withColumn("digest", F.sha2(_payload(), 256)).join(copies, same, "left").select("page_id", "url", "html", "refers_to")
    # The list of files is stored, so that nothing writes the archives again.
    return linked.mapInArrow(write, "path string, records long").checkpoint()


def read_archives(files: DataFrame, out_dir: str) -> DataFrame:
    """The records of archives: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to.

    A revisit has a null payload; its size and digest are those of the page it
    refers to. A payload that does not match its digest is an error.
    """
    schema = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(out_dir)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with store.open_input_stream(path, compression=None) as file:
                rows, size = [], 0
                for record in read_archive(file):
                    head, http, payload = parse_record(record)
                    full = head["WARC-Type"] == "response"
                    refers_to = head.get("X-Refers-To-Page-ID")
                    if full and head["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
                        raise ValueError(f"{path}: a payload differs from its digest")
                    page_id = head.get("X-Page-ID")
                    rows.append({"page_id": page_id and int(page_id), "url": head["WARC-Target-URI"],
                                 "payload": payload if full else None, "payload_bytes": int(http["Content-Length"]),
                                 "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "record_type": head["WARC-Type"], "refers_to": refers_to and int(refers_to)})
                    size += len(payload)
                    if size > 8_000_000 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return files.select("path").repartition("path").mapInArrow(read, schema)


def archive_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list what the archives then hold."""
    out_dir = new_run_dir(spark, "warc")
    files = write_archives(read_table(spark, folder, "pages"), out_dir)
    return read_archives(files, out_dir).drop("payload", "url")

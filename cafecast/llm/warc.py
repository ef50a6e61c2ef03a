"""Web archives with a Zstandard frame for each record and a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary; every record then is a frame of its
own, so a reader can start at any record and never holds more than one.  Pages with a payload that another
page has too are stored as revisits of that page, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.llm import files
from cafecast.session import materialize, run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20
READ_BYTES = 256 << 10
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: dict, date: str) -> bytes:
    """A WARC record of a page: a response with its payload, or a revisit with the HTTP header alone."""
    revisit, payload = page["refers_to"] is not None, (page["html"] or "").encode()
    block = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write an archive whose dictionary is trained on its first records; returns how many there were."""
    first, size = [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, [x[:READ_BYTES] for x in first])
    except zstandard.ZstdError:  # too few or too short records to learn from
        words = None
    if words:
        packed = zstandard.compress(words.as_bytes())
        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed)
    packer, count = zstandard.ZstdCompressor(level=3, dict_data=words), 0
    for count, data in enumerate(chain(first, records), 1):
        out.write(packer.compress(data))
    return count


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one frame each.  Raises ValueError where a frame is cut short."""
    words, rest = None, source.read(8)
    if int.from_bytes(rest[:4], "little") == DICTIONARY_FRAME:
        data, rest = source.read(int.from_bytes(rest[4:], "little")), b""
        if data[:4] == zstandard.FRAME_HEADER:
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        words = zstandard.ZstdCompressionDict(data)
    unpacker = zstandard.ZstdDecompressor(dict_data=words)
    while rest := rest or source.read(READ_BYTES):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """The page that a record is about.  Raises ValueError where header, lengths or digest do not agree."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", -1))
    if version != "WARC/1.1" or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a broken record: {fields.get('WARC-Record-ID')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = len(payload) == size and base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    if fields["WARC-Type"] == "response" and not whole:
        raise ValueError(f"a payload differs from its header: {fields['WARC-Record-ID']}")
    page, refers = (re.search(r"-?\d+", fields.get(x, "")) for x in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": page and int(page[0]), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": refers and int(refers[0]),
            "url": fields.get("WARC-Target-URI")}


def _write(folder: str, date: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for i in range(0, len(batch), 64) for page in batch.slice(i, 64).to_pylist())
        first = next(pages, None)
        if first:
            path = files.attempt_path(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.zst")
            with files.create(path) as out:
                count = write_archive(out, (record(page, date) for page in chain([first], pages)))
            yield pa.record_batch({"path": [path], "records": [count]})
    return work


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Store pages (``page_id``, ``url``, ``html``) as archives, one for each task; returns ``path, records``.

    Of pages with equal payloads the one with the largest id is stored in full, and the others refer to it.
    Rows that repeat its id are stored in full as well, and so are pages without an id if all of their group
    have none.  A null payload is empty.  ``date`` stands in every record as the time of capture.
    """
    rows = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(F.coalesce("html", F.lit(""))))
    kept = rows.groupBy("digest").agg(F.max("page_id").alias("kept"))
    rows = rows.join(kept, "digest").select("page_id", "url", "html", F.when(
        ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    return materialize(spark, rows.mapInArrow(_write(folder, date), "path string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    for path in (x for batch in batches for x in batch["path"].to_pylist()):
        with files.read(path) as source:
            rows = []
            for data in read_archive(source):
                rows.append(parse_record(data))
                if len(rows) == 5_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of the archives in the column ``path``; a broken archive fails the job."""
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(spark, pages, run_folder(spark, "warc"), "2024-12-31T00:00:00Z"))

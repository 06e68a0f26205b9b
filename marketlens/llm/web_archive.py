"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so one can be
read without the rest. The index lists captures sorted by reversed-host URL key
("com,example,www)/path") in compressed blocks; each index file ends with a
sparse directory of its blocks' first keys. A lookup binary-searches the
index files' first keys, then a directory, then a block, and reads just the
record's byte range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import time
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.files import new_file, open_file, read_range
from marketlens.llm.tables import keep, read_table
from marketlens.session import new_run_folder

# payloads of at least so many bytes are stored once
MIN_REVISIT_BYTES = 0
BLOCK_CAPTURES = 1000
NO_ID = -(1 << 63)

_CAPTURE = "url_key string, page_id long, path string, offset long, length long"
_PORTS = {"http": 80, "https": 443}


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme, default port and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, _PORTS.get(parts.scheme)) else ""
    except ValueError:
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(url: str, page_id: int | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names the page with the payload."""
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(len(payload)),
    }
    if refers_to is None:
        block = status + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        block = status + b"\r\n"
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, type, payload length and digest, referred page and payload of a record.

    The digest and length of a stored payload are computed from it; those of a
    revisit, which stores none, are the ones it was written with.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = headers["WARC-Record-ID"][len("<urn:page:"):-1]
    found = {"page_id": int(page) if page else None, "record_type": headers["WARC-Type"], "url": headers["WARC-Target-URI"]}
    if headers["WARC-Type"] == "revisit":
        return found | {
            "payload_bytes": int(headers["WARC-Payload-Length"]),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": int(headers["WARC-Refers-To"][len("<urn:page:"):-1]),
            "payload": None,
        }
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "refers_to": None, "payload": payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``); returns the captures.

    NULL ``html`` is an empty payload and a NULL ``url`` an empty one. Of pages
    with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is stored and the others refer to it. Rows that repeat
    its id are stored too, as are rows without an id. Other columns don't matter.
    """
    rows = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    stored = (
        rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least"))
        .where("stored <> least")
        .select("digest", "stored")
    )
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to")
    planned = rows.join(stored, "digest", "left").select("page_id", "url", "html", refers_to)
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz") as (path, stream):
            at = 0
            for batch in batches:
                captures = []
                for page_id, url, html, refers in zip(*(column.to_pylist() for column in batch.columns)):
                    payload = html.encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    record = _gzip(_record(url, page_id, payload, digest, refers, date))
                    stream.write(record)
                    captures.append((url_key(url), page_id, path, at, len(record)))
                    at += len(record)
                names = ["url_key", "page_id", "path", "offset", "length"]
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                columns = zip(*captures) if captures else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return keep(planned.mapInArrow(write, _CAPTURE), "archive_captures")


def _ordered(rows: DataFrame) -> DataFrame:
    # a URL captured very often still spreads over several files
    order = [F.col("url_key"), F.coalesce("page_id", F.lit(NO_ID))]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def write_index(captures: DataFrame, folder: str) -> list[tuple[tuple[str, int], str]]:
    """Write the sorted captures in blocks; returns each index file's first key and path."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        first = next(lines, None)
        if first is None:
            return
        directory, at, block = [], 0, [first]
        with new_file(folder, f"captures-{TaskContext.get().partitionId():06d}") as (path, stream):

            def flush() -> int:
                data = zlib.compress(json.dumps(block).encode())
                stream.write(data)
                directory.append((block[0][0], block[0][1], at, len(data)))
                return at + len(data)

            for line in lines:
                if len(block) == BLOCK_CAPTURES:
                    at, block = flush(), []
                block.append(line)
            at = flush()
            footer = zlib.compress(json.dumps(directory).encode())
            stream.write(footer + len(footer).to_bytes(8, "little"))
        yield pa.RecordBatch.from_pylist([{"url_key": first[0], "page_id": _place(first)[1], "path": path}])

    found = keep(_ordered(captures).mapInArrow(write, "url_key string, page_id long, path string"), "archive_index")
    return sorted(((row.url_key, row.page_id), row.path) for row in found.collect())


def _place(line: tuple) -> tuple[str, int]:
    return line[0], NO_ID if line[1] is None else line[1]


@lru_cache(maxsize=8)
def _directory(path: str) -> tuple[object, list]:
    file = open_file(path)
    size = int.from_bytes(read_range(file, file.size() - 8, 8), "little")
    return file, json.loads(zlib.decompress(read_range(file, file.size() - 8 - size, size)))


@lru_cache(maxsize=8)
def _block(path: str, number: int) -> list:
    file, directory = _directory(path)
    return json.loads(zlib.decompress(read_range(file, *directory[number][2:])))


@lru_cache(maxsize=32)
def _archive(path: str):
    return open_file(path)


def find_captures(index: list[tuple[tuple[str, int], str]], wanted: tuple[str, int]) -> Iterator[list]:
    """Captures of one URL key and page id, by binary search at every level."""
    for part in range(max(0, bisect_left(index, wanted, key=lambda entry: entry[0]) - 1), len(index)):
        if index[part][0] > wanted:
            return
        path = index[part][1]
        _, directory = _directory(path)
        for number in range(max(0, bisect_left(directory, wanted, key=_place) - 1), len(directory)):
            if _place(directory[number]) > wanted:
                return
            block = _block(path, number)
            for line in block[bisect_left(block, wanted, key=_place):]:
                if _place(line) != wanted:
                    break
                yield line


def read_captures(wanted: DataFrame, index: list[tuple[tuple[str, int], str]]) -> DataFrame:
    """The records of the pages named in ``wanted`` (``url, page_id``), each once.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload``; ``payload`` is NULL for revisits. Pages that the
    archives lack give no row.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([url_key(url) for url in batch.column("url").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([names, batch.column("page_id")], ["url_key", "page_id"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                found = []
                for line in zip(*(column.to_pylist() for column in part.columns)):
                    for _, _, path, offset, length in find_captures(index, _place(line)):
                        found.append(parse_record(zlib.decompress(read_range(_archive(path), offset, length), 31)))
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ]
    )
    named = wanted.select("url", "page_id").mapInArrow(keys, "url_key string, page_id long").distinct()
    return _ordered(named).mapInArrow(
        read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, index it, and read every page back."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_run_folder(spark, "web_archive")
    index = write_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    return read_captures(pages, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

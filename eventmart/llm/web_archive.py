"""WARC archives of web pages with a two-level index of captures.

``write_archive`` writes each page as a WARC record, one gzip member each, and indexes it. An
index line holds the page's URL key, whose host is reversed (``com,example,blog)/en/1``) so that
a site's pages lie together, and where the record is. The lines are sorted by key and packed
into compressed blocks; a sparse directory has the first and last key of every block. A lookup
searches the directory, reads only the blocks that can hold its keys, and then only the records.

Pages with equal payloads are stored once: the one with the smallest id as a response, others as
revisits that refer to it. Archive files are written by the tasks under names of their own. A
task that is run again leaves a file which no index line names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.frames import table
from eventmart.llm.url_filter import host_and_path
from eventmart.session import new_run_dir
from eventmart.sources.lake import stored

BLOCK_LINES = 3000
FILE_BYTES = 1 << 30
CAPTURES = "key string, page_id long, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's labels in reverse, ``)``, and all after the host. A URL
    without a host is its own key; null is the empty one."""
    host, _ = host_and_path(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)).otherwise(F.coalesce(url, F.lit("")))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page's HTTP response, or without its body if it refers to another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        headers["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    block = http + (payload if refers_to is None else b"")
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from a record. A revisit has no payload, but states its size and
    digest. A response whose payload doesn't fit its digest is damaged and raises."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    page, refers_to = (headers.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record of page {page}")
    return {"page_id": int(page) if page else None, "url": headers.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": int(refers_to) if refers_to else None, "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def _writer(folder: str, date: str):
    """Map (key, page_id, url, payload, refers_to) to index lines, writing the records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root)
        out, name = None, ""
        try:
            for batch in batches:
                places = []
                for page, url, payload, refers_to in zip(*(batch.column(c) for c in (1, 2, 3, 4))):
                    if out is None or out.tell() > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    record = gzip.compress(warc_record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date), 6, mtime=0)
                    places.append((name, out.tell(), len(record)))
                    out.write(record)
                files, offsets, lengths = zip(*places) if places else ((), (), ())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(files, pa.string()), pa.array(offsets, pa.int64()),
                                                  pa.array(lengths, pa.int64())], ["key", "page_id", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    return run


def _indexer(folder: str):
    """Map index lines in key order to the directory, writing them in compressed blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root)
        name, out, lines = f"{uuid.uuid4().hex}.gz", None, []

        def block(rows: list[list]) -> pa.RecordBatch:
            packed = gzip.compress("\n".join(json.dumps(row) for row in rows).encode(), 6, mtime=0)
            start = out.tell()
            out.write(packed)
            return pa.RecordBatch.from_pydict({"first_key": [rows[0][0]], "last_key": [rows[-1][0]], "block_file": [name],
                                               "block_offset": [start], "block_length": [len(packed)]})

        for batch in batches:
            lines += map(list, zip(*(column.to_pylist() for column in batch.columns)))
            if lines and out is None:
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            while len(lines) >= BLOCK_LINES:
                yield block(lines[:BLOCK_LINES])
                del lines[:BLOCK_LINES]
        if lines:
            yield block(lines)
        if out is not None:
            out.close()

    return run


def write_archive(pages: DataFrame, folder: str, dedup_from: int = 0, date: datetime | None = None,
                  id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write every row of ``pages`` to WARC files in ``folder`` and index them.

    The payload is the HTML in UTF-8, empty for null. Of equal payloads of at least
    ``dedup_from`` bytes, the page with the smallest id becomes the response; rows that repeat
    this id, and rows without an id, are responses too. ``date`` is when the pages were fetched,
    by default now. Other columns are ignored.
    """
    rows = pages.select(url_key(F.col(url_column).cast("string")).alias("key"), F.col(id_column).cast("long").alias("page_id"),
                        F.col(url_column).cast("string").alias("url"), F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    groups = (rows.where((F.length("payload") >= dedup_from) & F.col("page_id").isNotNull()).groupBy("same")
              .agg(F.min("page_id").alias("response"), F.count("*").alias("found")).where("found > 1").select("same", "response"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = stored(rows.join(groups, "same", "left")
                     .select("key", "page_id", "url", "payload", F.when(F.col("page_id") != F.col("response"), F.col("response")))
                     .mapInArrow(_writer(f"{folder}/warc", stamp), CAPTURES), "captures")
    order = ["key", "page_id", "file", "offset"]
    (written.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_indexer(f"{folder}/index"), "first_key string, last_key string, block_file string, block_offset long, block_length long")
     .write.parquet(f"{folder}/directory"))


def _block_finder(folder: str):
    """Map sorted keys to the index blocks that can hold them, by binary search in the part of
    the directory that spans them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(f"{folder}/directory")
        directory = pyarrow.dataset.dataset(root, filesystem=system, format="parquet")
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            spanned = (pyarrow.dataset.field("last_key") >= min(keys)) & (pyarrow.dataset.field("first_key") <= max(keys))
            blocks = directory.to_table(filter=spanned).sort_by([("first_key", "ascending"), ("last_key", "ascending")])
            first, last = blocks["first_key"].to_pylist(), blocks["last_key"].to_pylist()
            hits = sorted({at for key in keys for at in range(bisect_left(last, key), bisect_right(first, key))})
            yield from blocks.take(pa.array(hits, pa.int64())).select(["block_file", "block_offset", "block_length"]).combine_chunks().to_batches()

    return run


def _block_reader(folder: str):
    """Map blocks to their index lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pieces in _read_ranges(batches, f"{folder}/index"):
            for piece in pieces:
                columns = zip(*map(json.loads, piece.decode().split("\n")))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                 ["key", "page_id", "file", "offset", "length"])

    return run


def _read_ranges(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    """For batches of (file, offset, length), the unpacked bytes of each range."""
    system, root = _opened(folder)
    opened: tuple[str, pa.NativeFile | None] = ("", None)

    def read(batch: pa.RecordBatch) -> Iterator[bytes]:
        nonlocal opened
        for file, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            if file != opened[0]:
                if opened[1] is not None:
                    opened[1].close()
                opened = (file, system.open_input_file(f"{root}/{file}"))
            yield gzip.decompress(opened[1].read_at(length, offset))

    for batch in batches:
        yield batch, read(batch)


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Index lines of all captures of the URLs in the only column of ``urls``."""
    keys = stored(urls.select(url_key(F.col(urls.columns[0]).cast("string")).alias("key")).distinct(), "wanted-keys")
    blocks = (keys.repartitionByRange("key").sortWithinPartitions("key")
              .mapInArrow(_block_finder(folder), "block_file string, block_offset long, block_length long").distinct())
    return blocks.mapInArrow(_block_reader(folder), CAPTURES).join(keys, "key", "left_semi")


def read_captures(captures: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that index lines point to, with the columns of ``RECORDS``; without
    ``payload`` that column is null, while payloads are still read and checked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for _, pieces in _read_ranges(batches, f"{folder}/warc"):
            rows = []
            for piece in pieces:
                rows.append(read_record(piece) if payload else read_record(piece) | {"payload": None})
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    order = ["file", "offset"]
    return captures.select("file", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive all pages, look all their URLs up in the archive and describe the records found."""
    folder = out or new_run_dir(spark, "web-archive")
    pages = table(spark, root, "pages")
    write_archive(pages, folder)
    return (read_captures(find_captures(pages.select("url"), folder), folder, payload=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))

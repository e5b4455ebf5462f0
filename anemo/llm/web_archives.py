"""Write web pages as ZIP-packaged WARC archives and range-read them back.

Each archive is a ZIP file of two stored members: the WARC records, each
compressed on its own, and an index of where they begin.  A payload is stored
once; later pages with the same payload become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm import zip_ranges
from anemo.session import run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.json"
MIN_REVISIT_BYTES = 100
BLOCK_BYTES = 4 << 20
ARCHIVE_BYTES = 1 << 30
CAPTURED = "2026-03-01T00:00:00Z"
RECORD_URN = "urn:page:"
MADE_SCHEMA = "path string, records long"
BLOCK_SCHEMA = "path string, start long, lengths array<int>"
READ_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record, gzip-compressed on its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{RECORD_URN}{'' if page_id is None else page_id}>"),
        ("WARC-Date", CAPTURED),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Payload-Length", str(len(payload))),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        # Control characters and blanks would break the header.
        fields.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    if revisit:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of a compressed record, with its payload checked against its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    length = int(fields["WARC-Payload-Length"])
    if kind == "response":
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if len(payload) != length or hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page = lambda name: fields.get(name, "").strip("<>").removeprefix(RECORD_URN)
    return {
        "page_id": int(page("WARC-Record-ID")) if page("WARC-Record-ID") else None,
        "url": fields.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest,
        "record_type": kind, "refers_to": int(page("WARC-Refers-To")) if page("WARC-Refers-To") else None,
    }


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to`` and ``revisit`` to pages with a ``payload`` and ``digest``.

    Pages are grouped by digest without their payloads, so a payload shared
    by very many pages costs one small row for each task that read it.
    """
    keyed = pages.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    decided = keyed.distinct().join(first, "digest").select(
        F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), "refers_to"
    )
    # Of rows that repeat a page the first is the response.
    nth = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    joined = pages.withColumn("nth", nth).join(
        decided, (F.col("page_id") == F.col("of_page")) & (F.col("digest") == F.col("of_digest")), "left"
    )
    revisit = F.coalesce((F.col("page_id") != F.col("refers_to")) | (F.col("nth") > 1), F.lit(False)) & F.col("refers_to").isNotNull()
    return joined.select("page_id", "url", "payload", "digest", "refers_to", revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page into archives under ``folder``.

    Takes ``page_id``, ``url`` and ``html``; a null html is an empty payload.
    Returns ``path`` and ``records`` of every archive.  An archive of a task
    that is run again gets a new name, and only finished ones are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            store, name = _open(path)
            store.create_dir(name.rpartition("/")[0], recursive=True)
            lengths, size = [], 0
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as data:
                    while row is not None and size < ARCHIVE_BYTES:
                        record = warc_record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], row["revisit"])
                        data.write(record)
                        lengths.append(len(record))
                        size += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, json.dumps(lengths))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(lengths)]})

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    return mark_revisits(rows).mapInArrow(write, MADE_SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the archives listed in the column ``path``.

    The directories and indexes are read first; blocks of neighbouring
    records are then dealt over the cluster and each is one range read.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, name = _open(path)
            with store.open_input_file(name) as file:
                found = zip_ranges.members(file)
                at = zip_ranges.data_offset(file, found[RECORDS])
                lengths = json.loads(zip_ranges.read_member(file, found[INDEX]))
            blocks = {"path": [], "start": [], "lengths": []}
            block, size = [], 0
            for i, length in enumerate(lengths):
                block.append(length)
                size += length
                if size >= BLOCK_BYTES or i == len(lengths) - 1:
                    for column, value in zip(blocks.values(), (path, at, block)):
                        column.append(value)
                    at, block, size = at + size, [], 0
            yield pa.RecordBatch.from_pydict(blocks, pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int32()))]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            store, name = _open(block["path"])
            with store.open_input_file(name) as file:
                data = file.read_at(sum(block["lengths"]), block["start"])
            records, at = [], 0
            for length in block["lengths"]:
                records.append(parse_record(data[at: at + length]))
                at += length
            yield pa.RecordBatch.from_pylist(records, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ]))

    blocks = archives.select("path").mapInArrow(locate, BLOCK_SCHEMA)
    return blocks.repartition("path", "start").mapInArrow(read, READ_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in the cluster's shared folder and read them back.

    Returns per page: ``page_id``, ``url`` (percent-encoded), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.  Of pages with the
    same payload of at least 100 bytes, that with the smallest page_id is the
    response and the others revisit it; pages without an id are responses.
    Extra columns are ignored; no rows give no rows.
    """
    folder = run_folder(pages.sparkSession, "archives")
    made = write_archives(pages, folder).checkpoint()
    return read_archives(made)

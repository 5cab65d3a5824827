"""Compressed WARC archives: written with a dictionary of their own, and read back.

An archive starts with a Zstandard dictionary in a skippable frame, built from the
first few MB of its records; after it, every record is a frame of its own, so one
record can be read without the others. Pages resemble one another, and a record
that is compressed alone gains most from what the dictionary already holds.

Equal payloads are stored once. Their pages are found by digest before anything is
written, and later pages become ``revisit`` records that refer to the first.

Archives are written by the tasks that hold the pages, to storage all executors
share. A task that runs twice leaves a second set of files, but only files named
in the stored list of archives are ever read.
"""

from __future__ import annotations

import hashlib
import io
import os
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm.storage import read_table, saved
from hitpath.runtime import new_run_dir, ship_package

#: Frame type that the .warc.zst convention gives to a leading dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Records at the start of an archive that its dictionary is built from.
SAMPLE_BYTES = 4 * 1024 * 1024
#: An archive is closed once this much has been written to it.
ARCHIVE_BYTES = 1024**3
#: Smaller payloads are stored each time; a reference would save nothing.
SHORTEST_REVISITED = 100
_PAGE = "urn:page:"


class Record(NamedTuple):
    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


def _name(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    page_id = name.removeprefix(f"<{_PAGE}").removesuffix(">")
    return int(page_id) if page_id else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of page ``first``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in url or "" if c > " ") or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields["WARC-Refers-To"] = _name(first)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for ``records``; their plain bytes if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archives(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to archives under ``folder``, yielding the path and size in records of each."""
    files, root = fs.FileSystem.from_uri(folder)
    record = next(records, None)
    while record is not None:
        sample, size = [], 0
        while record is not None and size < SAMPLE_BYTES:
            sample.append(record)
            size += len(record)
            record = next(records, None)
        dictionary = build_dictionary(sample)
        coder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        name, count = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            written = 0
            while sample or (record is not None and written < ARCHIVE_BYTES):
                if sample:
                    current = sample.pop(0)
                else:
                    current, record = record, next(records, None)
                frame = coder.compress(current)
                out.write(frame)
                written += len(frame)
                count += 1
        yield f"{folder}/{name}", count


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive, each response's payload checked against its digest."""
    kind, size = struct.unpack("<II", file.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with its dictionary")
    coder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    lines = io.BufferedReader(coder.stream_reader(file, read_across_frames=True), 1 << 20)
    while lines.readline().startswith(b"WARC/"):
        fields = {}
        while line := lines.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        length, first = int(fields["WARC-Payload-Length"]), fields.get("WARC-Refers-To")
        if first is None:
            payload = block.partition(b"\r\n\r\n")[2]
            if (length, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
                raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        page_id = _page(fields["WARC-Record-ID"])
        yield Record(page_id, length, digest, fields["WARC-Type"], None if first is None else _page(first))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id`` bigint, ``url``, ``html``) to archives in ``folder``.

    Among pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` keeps the payload and the others refer to it. Rows that
    repeat that ``page_id`` keep theirs, too. A null ``html`` is an empty payload.
    Returns the stored list of archives: ``archive, records``. No pages, no archives.

    ``folder`` must be a path or address that pyarrow can write to from every machine.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        html.alias("html"), F.sha2(html, 256).alias("digest"),
    )
    firsts = saved(
        pages.where(F.octet_length("html") >= SHORTEST_REVISITED)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1").select("digest", "first"),
        "first-pages",
    )
    planned = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "html", "digest", F.expr("CASE WHEN NOT page_id <=> first THEN first END").alias("first")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder if "://" in folder else os.path.abspath(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, page, digest, first in zip(*batch.columns, strict=True):
                    payload = page.as_buffer().to_pybytes()
                    yield record_bytes(page_id.as_py(), url.as_py(), payload, digest.as_py(), first.as_py(), date)

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for archive, count in write_archives(records(), folder):
            yield pa.RecordBatch.from_pydict({"archive": [archive], "records": pa.array([count], pa.int64())})

    return saved(planned.mapInArrow(write, "archive string, records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the listed ``archives`` (see ``archive_pages``).

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    Archives are read as streams, one task for each.
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def table(rows: list[Record]) -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=list(Record._fields))

        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(archive)
                with files.open_input_stream(path, compression=None) as file:
                    rows = []
                    for record in read_records(file):
                        rows.append(record)
                        if len(rows) == 10_000:
                            yield table(rows)
                            rows = []
                    if rows:
                        yield table(rows)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` in a fresh shared folder and list what the archives hold."""
    folder = new_run_dir(spark, None, "warc")
    return read_archives(archive_pages(read_table(spark, tables_dir, "pages"), folder))

"""WARC archives of web pages: written by tasks, read back in byte ranges.

Each record is a gzip member of its own, so an archive can be read from any
member on.  A reading task gets a range of bytes, looks for gzip magic there,
and takes a place as a record only when it decodes to a WARC header; chance
matches inside compressed data do not.  A record belongs to the range in which
it starts, also when it ends beyond, so every record is read exactly once.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import shared_root

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, page: int | None, url: str | None, date: str, payload: bytes, first: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"), ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else " ".join(url.split())), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    if kind == "revisit":
        fields += [("WARC-Refers-To", f"<urn:page:{first}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, level: int = 1) -> list[tuple[str, int]]:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the archives' paths and sizes.

    Of pages with equal payloads of at least ``least_bytes``, that with the smallest
    page_id is a response and the others revisit it without a payload of their own.
    A null html is empty; a null url is left out.  A page without page_id is always a
    response.  Rows that repeat the first page's id are responses too.  ``folder`` must
    be shared by the cluster; each attempt of a task writes a file of its own, and only
    those of finished tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("sha"))
    copies = rows.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written out first: joined as a stored table, a payload that very many pages share is split over tasks.
    shared_root(pages.sparkSession)
    copies = copies.checkpoint()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, root = FileSystem.from_uri(folder)
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz"
        size = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    first = row["first"]
                    kind = "revisit" if None not in (first, row["page_id"]) and first != row["page_id"] else "response"
                    packer = zlib.compressobj(level, wbits=31)
                    record = _record(kind, row["page_id"], row["url"], date, row["html"].encode(), first)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": pa.array([size], pa.int64())})

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    small = F.octet_length("html") < least_bytes
    rows = rows.join(copies, "sha", "left").withColumn("first", F.when(~small, F.col("first")))
    written = rows.select("page_id", "url", "html", "first").mapInArrow(task, "path string, size long")
    return [(r.path, r.size) for r in written.collect()]  # one row for each file


def _members(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Decoded records that start in the given range of bytes."""
    at = start
    while at < stop:
        file.seek(at)
        window = file.read(min(READ_BYTES, stop - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        at += found
        if at >= stop:
            return
        file.seek(at)
        unpacker, parts, used = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpacker.eof and (data := file.read(1 << 16)):
                parts.append(unpacker.decompress(data))
                used += len(data)
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                    raise zlib.error("not a record")
        except zlib.error:
            at += 1
            continue
        if not unpacker.eof:
            at += 1
            continue
        yield b"".join(parts)
        at += used - len(unpacker.unused_data)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), digest(payload)) != (size, stated):
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    page = lambda name: int(p) if (p := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": stated, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload}


def read_archives(spark, files: list[tuple[str, int]], with_payload: bool = True,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload of every record.

    ``files`` are paths and sizes as ``write_archives`` returns them.  A payload that
    does not match its record's digest is an error.
    """
    columns = ["page_id long", "url string", "payload_bytes long", "payload_digest string", "record_type string",
               "refers_to long"] + ["payload binary"] * with_payload
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                        for c in columns])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = FileSystem.from_uri(part["path"])
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for record in _members(file, part["start"], part["stop"]):
                        row = _parse(record)
                        rows.append({name: row[name] for name in schema.names})
                        held += len(record) * with_payload + 200
                        if held > READ_BYTES * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    parts = [(path, at, min(at + range_bytes, size)) for path, size in files for at in range(0, size, range_bytes)]
    ranges = spark.createDataFrame(parts, "path string, start long, stop long")
    return ranges.repartition(max(1, len(parts))).mapInArrow(task, ", ".join(columns))


def archive_folder(spark) -> str:
    """A new folder for archives under the cluster's shared folder."""
    return f"{shared_root(spark)}/lectern/warc/{uuid4().hex}"

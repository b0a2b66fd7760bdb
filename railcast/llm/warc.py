"""Web archives of individually compressed records with a shared dictionary.

Every Spark partition writes one WARC/1.1 file.  A Zstandard dictionary is
trained on the file's first records and stored at its start, in a skippable
frame, so that the file explains itself; each record is then a frame of its
own.  Small pages compress well that way, and any record can be read alone.

Pages with equal payloads are stored once: one page keeps its payload as a
``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railcast.llm.storage import Stored

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Payload bytes of the first records from which a dictionary is trained.
SAMPLE_BYTES = 2 << 20
LEVEL = 3
READ_BYTES = 1 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records bigint, bytes bigint"
RECORDS = (
    "record_id string, record_type string, refers_to string, url string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def _record(row: dict) -> bytes:
    """One WARC record with its HTTP response."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {row['date']}",
        f"WARC-Target-URI: {''.join((row['url'] or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
    ]
    if revisit:
        headers += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the samples; None if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row) for batch in batches for row in batch.to_pylist())
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        store, base = fs.FileSystem.from_uri(folder)
        # Each attempt of a task writes a file of its own; only the files that
        # the manifest names count.
        path = f"{base}/{uuid4().hex}.warc.zst"
        count = 0
        learned = _dictionary(first)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=learned)
        with store.open_output_stream(path, compression=None) as out:
            if learned:
                content = learned.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for record in chain(first, records):
                out.write(packer.compress(record))
                count += 1
            size = out.tell()
        yield pa.record_batch([[path.rpartition("/")[2]], [count], [size]], names=["path", "records", "bytes"])

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as ``.warc.zst`` files into ``folder``, an address that
    driver and executors share; returns the manifest ``(path, records, bytes)``.

    ``pages`` has ``record_id`` (a URI), ``refers_to`` (the record with the
    same payload, or NULL), ``url`` and ``payload`` (binary, NULL is empty);
    other columns are not stored.  An empty table writes no file.
    """
    spark = pages.sparkSession
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(where)
    address = store.makeQualified(where).toString().replace("file:/", "file:///", 1).replace("file://///", "file:///")
    rows = pages.select("record_id", "refers_to", "url", "payload", F.lit(date).alias("date"))
    written = Stored(rows.mapInArrow(_writer(address), MANIFEST), "archive-manifest").read()
    return written.withColumn("path", F.concat(F.lit(address + "/"), "path"))


def _frames(source) -> Iterator[bytes]:
    """Decompressed records of an archive, one at a time."""
    head = source.read(8)
    learned = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        learned = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1]))
        head = b""
    unpacker = zstandard.ZstdDecompressor(dict_data=learned)
    data = head or source.read(READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "record_type": kind,
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": digest,
        "payload_bytes": int(response["Content-Length"]),
        "payload": payload if kind == "response" else None,
    }


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        [("record_id", text), ("record_type", text), ("refers_to", text), ("url", text)]
        + [("payload_digest", text), ("payload_bytes", number), ("payload", pa.binary())]
    )
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, base = fs.FileSystem.from_uri(path)
            with store.open_input_stream(base, compression=None) as source:
                rows, size = [], 0
                for record in _frames(source):
                    rows.append(_parsed(record))
                    size += len(record)
                    if size >= 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Records of the archives that ``manifest`` names in ``path``, payloads
    checked against their digests; a revisit has no payload of its own."""
    files = manifest.select("path").repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(_reader, RECORDS)


def archive_pages(
    pages: DataFrame, folder: str, id_col: str = "page_id", payload_col: str = "html"
) -> DataFrame:
    """Archive a table of pages (``id_col``, ``url``, ``payload_col``) and
    return the manifest.

    Of pages with equal payloads the one with the largest id is stored in
    full, and so are rows that share that id; the others refer to it.  A page
    without an id refers to an equal one that has an id, if there is any.
    """
    digests = Stored(
        pages.select(F.col(id_col).alias("id"), F.sha1(F.coalesce(F.col(payload_col), F.lit("")).cast("binary")).alias("digest")),
        "page-digests",
    ).read()
    shared = digests.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("pages"))
    shared = Stored(shared.where("pages > 1 AND first IS NOT NULL").select("digest", "first"), "shared-payloads").read()
    revisits = (
        digests.join(shared, "digest").where("NOT (id <=> first)").select(F.col("id").alias("revisit_id"), "digest", "first")
    ).distinct()
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    same = F.col("id").eqNullSafe(F.col("revisit_id")) & (F.sha1("payload") == F.col("digest"))
    named = rows.join(revisits, same, "left").select(
        record_uri(F.col("id")).alias("record_id"),
        F.when(F.col("first").isNotNull(), record_uri(F.col("first"))).alias("refers_to"),
        "url",
        "payload",
    )
    return write_archives(named, folder)


URI = "urn:page:"


def record_uri(page_id: Column) -> Column:
    """Name of a page's record; a page without an id has an empty last part."""
    return F.concat(F.lit(URI), F.coalesce(page_id.cast("string"), F.lit("")))


def page_of(record_id: Column) -> Column:
    """The page id, as a string, that :func:`record_uri` put in a name."""
    return F.nullif(F.substring_index(record_id, ":", -1), F.lit(""))

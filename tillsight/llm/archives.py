"""Web archives (WARC): write pages, normalise archives compressed as one stream, read records by offset.

An archive that was compressed as a whole can only be read from its start. The normaliser inflates
such a file once, writes every record as a gzip member of its own, and lists each record's offset
and length in an index file beside the archive, so that any record can be read alone.

Files are written by the tasks through Arrow's file systems (local, HDFS, S3, GCS). Every attempt
of a task writes files of its own, and only those of successful attempts are listed and read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

GZIP = 31  # zlib's window setting for gzip streams
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long"
RECORD = ("record_id string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, url string, payload binary")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """A response, or a revisit of ``original`` without the payload."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {SAME_PAYLOAD}"]
        payload = b""
    head.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def read_headers(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of an inflated archive, holding one record at a time."""
    buffer = bytearray()
    need = 0
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= max(need, 1):
            if not need:
                at = buffer.find(b"\r\n\r\n")
                if at < 0:
                    break
                need = at + 8 + int(read_headers(bytes(buffer[:at]))["content-length"])
                continue
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer:
        raise ValueError("the archive ends within a record")


def inflate(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of one or several members."""
    inflater = zlib.decompressobj(GZIP)
    while data := stream.read(size):
        while data:
            yield inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(GZIP)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20, level: int = 1,
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   min_bytes: int = 0) -> DataFrame:
    """Write every page as a record of WARC files compressed as one stream; returns their paths.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the smallest id is kept
    as a response and the others as revisits that refer to it. A null payload is an empty one.
    """
    page = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.encode(payload_column, "UTF-8"), F.lit(b"")).alias("payload")
                        ).withColumn("sha", F.sha1("payload"))
    # Only payloads that occur twice are joined back, from a written table, so that a very common one can be split.
    repeated = materialize(page.where(F.length("payload") >= min_bytes).groupBy("sha")
                           .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    original = F.when(~F.col("first").eqNullSafe(F.col("id")) & (F.length("payload") >= min_bytes), F.col("first"))
    rows = page.join(repeated, "sha", "left").select(F.col("id").cast("string"), "url", "payload",
                                                     original.cast("string").alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        path, out, deflater, size = "", None, None, 0
        for batch in batches:
            for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    out, deflater, size = store.open_output_stream(f"{base}/{path}", compression=None), zlib.compressobj(level, wbits=GZIP), 0
                record = record_bytes(page_id or "", url, payload, digest_of(payload), first)
                out.write(deflater.compress(record))
                size += len(record)
                if size >= archive_bytes:
                    out.write(deflater.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path]})
        if out is not None:
            out.write(deflater.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    make_folder(folder)
    return materialize(rows.mapInArrow(write, "archive string"))


def make_folder(folder: str) -> None:
    store, base = open_folder(folder)
    store.create_dir(base, recursive=True)


def normalise_archives(archives: DataFrame, folder: str, target: str, level: int = 1) -> DataFrame:
    """Rewrite each archive of ``folder`` with one gzip member a record, and an index file beside it.

    Takes a column ``archive`` of file names; returns (archive, offset, length) for every record.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        to, new_base = open_folder(target)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                new, at, offsets, lengths = f"{uuid.uuid4().hex}.warc.gz", 0, [], []
                with (store.open_input_stream(f"{base}/{name}", compression=None) as source,
                      to.open_output_stream(f"{new_base}/{new}", compression=None) as out,
                      to.open_output_stream(f"{new_base}/{new}.idx", compression=None) as index):
                    for record in split_records(inflate(source)):
                        deflater = zlib.compressobj(level, wbits=GZIP)
                        member = deflater.compress(record) + deflater.flush()
                        out.write(member)
                        headers = read_headers(record[:record.index(b"\r\n\r\n")])
                        index.write(json.dumps({"offset": at, "length": len(member), "id": headers["warc-record-id"],
                                                "type": headers["warc-type"]}).encode() + b"\n")
                        offsets.append(at)
                        lengths.append(len(member))
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"archive": [new] * len(offsets), "offset": offsets, "length": lengths})

    make_folder(target)
    # An archive a task, as far as the session's number of partitions goes.
    spread = archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")
    return materialize(spread.mapInArrow(rewrite, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each read and inflated alone."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("url", pa.string()),
                            ("payload", pa.binary())])
        name, source = None, None
        for batch in batches:
            out, size = [], 0
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{base}/{archive}")
                source.seek(offset)
                record = zlib.decompress(source.read(length), GZIP)
                at = record.index(b"\r\n\r\n")
                headers = read_headers(record[:at])
                payload = record[at + 4:-4]
                kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and digest_of(payload) != digest:
                    raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
                identity = headers["warc-record-id"][len("<urn:page:"):-1]
                original = headers.get("warc-refers-to")
                out.append({"record_id": identity or None, "record_type": kind,
                            "refers_to": original and original[len("<urn:page:"):-1], "payload_digest": digest,
                            "payload_bytes": int(headers["x-payload-length"]), "url": headers.get("warc-target-uri"),
                            "payload": payload})
                size += len(payload)
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return index.mapInArrow(read, RECORD)

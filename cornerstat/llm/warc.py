"""WARC archives with an index that is written first and read first.

Writing yields a row per record: file, offset, length, url and payload digest.
Reading selects records from that index alone, sorts their byte ranges,
joins ranges that lie close together, and fetches each joined range with one
read. Records are single gzip members, so any of them opens on its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerstat.session import drop_at_end, fresh_dir, stored
from cornerstat.sources.tables import read_table

#: Ranges with smaller gaps are read together, up to the second size.
GAP_BYTES = 64_000
READ_BYTES = 8_000_000

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the headers only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    name = uuid.uuid4().urn if page_id is None else f"urn:page:{page_id}"
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def unpack(record: bytes) -> dict:
    """Type, reference, digest, payload size and payload of a record."""
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    refers_to = fields.get("WARC-Refers-To")
    return {"record_type": fields["WARC-Type"], "refers_to": refers_to and int(refers_to[10:-1]),
            "payload_digest": fields["WARC-Payload-Digest"][5:], "payload_bytes": size,
            "payload": payload if refers_to is None else None}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the index.

    Of equal payloads of ``min_bytes`` or more, the one with the smallest page
    id is stored and the others refer to it. A null html is an empty payload.
    Repeated rows of the smallest id are all stored, as are pages whose equals
    all lack an id. A task that runs again writes a new file; the index, stored once,
    names only files of finished tasks. Extra columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    key = F.sha1("payload")
    equal = rows.where(F.octet_length("payload") >= min_bytes).groupBy(key.alias("sha1")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(equal.where("n > 1 AND first IS NOT NULL").select("sha1", "first"), "equal-payloads")
    joined = rows.join(first, key == F.col("sha1"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    digest = payload_digest(body)
                    record = pack(page_id, url, body, digest, refers_to, date)
                    out.write(record)
                    index.append((page_id, url, digest, name, at, len(record)))
                    at += len(record)
                columns = list(zip(*index)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 3, pa.int64(), pa.int64()))],
                    names=names(INDEX))

    return stored(joined.mapInArrow(write, INDEX), "archive-index")


def joined_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) ranges as fewer (offset, length, ranges inside) reads."""
    reads: list = []
    for at, length in ranges:
        last = reads[-1] if reads else None
        if last and at - last[0] - last[1] <= GAP_BYTES and at + length - last[0] <= READ_BYTES:
            last[1] = max(last[1], at + length - last[0])
            last[2].append((at, length))
        else:
            reads.append([at, length, [(at, length)]])
    return [tuple(r) for r in reads]


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that ``selected`` rows of an index point to, read by byte ranges."""
    def read(batches) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = batch.to_pylist()
            for name in dict.fromkeys(r["file"] for r in rows):
                own = iter([r for r in rows if r["file"] == name])
                with store.open_input_file(f"{path}/{name}") as file:
                    for at, length, inside in joined_ranges([(r["offset"], r["length"]) for r in rows if r["file"] == name]):
                        data = file.read_at(length, at)
                        out = [{**next(own), **unpack(data[a - at:a - at + n])} for a, n in inside]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([r[c] for r in out], t) for c, t in zip(names(RECORD), types)], names=names(RECORD))

    ordered = selected.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All crawled pages after a round through archives: payload size, digest, and which pages are revisits."""
    folder = fresh_dir(spark, "archives")
    index = write_archives(read_table(spark, root, "pages"), folder)
    if not index.isEmpty():
        drop_at_end(spark, folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives packed in ZIP files: write page records, then read them back by byte range.

Each archive stores its members uncompressed, so a record inside ``archive/data.warc.gz`` can
be read with one range request.  The reader parses the central directory itself, ZIP64
included, and never extracts a member.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import fresh_folder, written

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.json"
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path (local, HDFS or object store) and the path within it."""
    return fs.FileSystem.from_uri(path if "://" in path else "/" + path.lstrip("/"))


def record(kind: str, page: object, url: str | None, digest: str, payload: bytes, size: int, refers_to: object, date: str) -> bytes:
    """One gzipped record.  A revisit has its HTTP header, which tells the payload's size, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{json.dumps(page)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{json.dumps(refers_to)}>" if kind == "revisit" else None,
        "WARC-Profile": PROFILE if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse(raw: bytes) -> tuple[dict[str, str], bytes, int]:
    """A gzipped record's header, its payload and the payload size that its HTTP header tells."""
    head, _, rest = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = next(line.split(b": ")[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    return fields, payload, int(told)


def members(read_at: Callable[[int, int], bytes], size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes start and how many they are.  ``read_at(count, offset)``
    reads a range; only the directory and the members' own headers are read."""
    tail_at = max(0, size - 65_557)
    tail = read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", read_at(56, at), 32)
    directory, at, found = read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<LLHHH", directory, at + 20)
        (offset,) = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, width = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                plain, packed, offset = (next(wide) if x == 2**32 - 1 else x for x in (plain, packed, offset))
            extra = extra[4 + width :]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", read_at(30, offset), 26)
            found[name] = (offset + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + note_size
    return found


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``payload`` and ``response_id`` as archives in ``folder`` and return
    their paths.  A page whose ``response_id`` is another page becomes a revisit of it.  A task
    that runs again writes new files; only the listed ones count."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = located(folder)
        place.create_dir(root, recursive=True)
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.zip"
            with place.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                archive.writestr(RECORDS, data.getvalue())
                archive.writestr(INDEX, "\n".join(index))
            data.seek(0)
            data.truncate()
            index.clear()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

        for batch in batches:
            date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
            for page, url, payload, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                kind = "response" if page == response else "revisit"
                raw = record(kind, page, url, digest, payload if kind == "response" else b"", len(payload), response, date)
                index.append(f"{data.tell()} {len(raw)}")
                data.write(raw)
                if data.tell() >= ARCHIVE_BYTES:
                    yield close()
        if index:
            yield close()

    return written(pages.select("page_id", "url", "payload", "response_id").mapInArrow(pack, "path string"), "archives")


def read(paths: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``.  Indexes become byte ranges first, and the ranges
    are dealt out evenly, so one large archive is read by many tasks."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                place, name = located(path)
                with place.open_input_file(name) as file:
                    found = members(file.read_at, file.size())
                    start, _ = found[RECORDS]
                    index = [line.split() for line in file.read_at(found[INDEX][1], found[INDEX][0]).decode().split("\n")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(index)), pa.array([start + int(a) for a, _ in index]), pa.array([int(n) for _, n in index])],
                    ["path", "start", "size"],
                )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != name:
                    if file:
                        file.close()
                    place, inner = located(path)
                    name, file = path, place.open_input_file(inner)
                head, payload, told = parse(file.read_at(size, start))
                digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record in {path} at {start}")
                page, other = (json.loads(head.get(k, "<urn:page:null>")[10:-1]) for k in ("WARC-Record-ID", "WARC-Refers-To"))
                rows.append((page, told, digest, kind, other, head.get("WARC-Target-URI")))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if file:
            file.close()

    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    names = [f.split()[0] for f in fields.split(", ")]
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = paths.mapInArrow(ranges, "path string, start long, size long").repartitionByRange(parts, "path", "start")
    return dealt.sortWithinPartitions("path", "start").mapInArrow(records, fields)


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` and return what the archives hold.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is
    stored and the others refer to it; rows that repeat that page are stored too.  A null
    html counts as empty.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha", F.sha1("payload"))
    last = pages.groupBy("_sha").agg(F.max("page_id").alias("_last"))
    response = F.when(F.length("payload") >= least_bytes, F.col("_last")).otherwise(F.col("page_id"))
    decided = pages.join(last.hint("merge"), "_sha").withColumn("response_id", response)
    return read(write(decided, fresh_folder(pages.sparkSession, "zip")))

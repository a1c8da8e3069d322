"""Web archives with an index: records are found by file, offset and length, not by scanning.

Pages are written as WARC 1.1, each record compressed by itself.  A page whose payload
equals that of a later one becomes a revisit record without a payload.  The index
is a table with a row for each record; readers pick the rows they want and fetch
neighbouring ones in one read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm import files
from agora.runtime import write_table

INDEX = "path string, offset long, length long, url string, payload_digest string, record_type string"
RECORD = "url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

GAP = 1 << 16  # bytes between two records that are read over rather than sought past
READ_BYTES = 8 << 20  # most bytes fetched in one read, but for a larger record
TASK_BYTES = 2 * READ_BYTES  # compressed records that a task reads, about
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:%s>"


def _record(page, url: str, digest: str, size: int, payload: bytes, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID % ("" if page is None else page),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _ID % refers_to, "WARC-Profile": _SAME}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame,
    folder: str,
    page: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_revisit: int = 0,
) -> DataFrame:
    """Archive every page below ``folder`` and return the written index.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with the
    largest key holds the payload and the others refer to it.  A null page has an
    empty payload and a null url is empty; rows that repeat a key all hold a payload,
    and a row without a key refers to a page with one.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    hashed = pages.select(F.col(page).cast("long").alias("page"), F.coalesce(url, F.lit("")).alias("url"), body.alias("html"))
    hashed = hashed.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    copies = hashed.where(F.col("size") >= least_revisit).groupBy("digest")
    held = write_table(
        copies.agg(F.max("page").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder"),
        f"{folder}/copies",
    )
    copied = ~F.col("page").eqNullSafe(F.col("holder"))
    found = hashed.join(held, "digest", "left").withColumn("refers_to", F.when(copied, F.col("holder")))
    payload = F.when(F.col("refers_to").isNull(), F.col("html")).cast("binary")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, offset = None, "", 0
        for batch in batches:
            rows = []
            for number, address, hexed, size, refers_to, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, out = files.create(f"{folder}/archives", ".warc.gz")
                digest = base64.b32encode(bytes.fromhex(hexed)).decode()
                record = _record(number, address, digest, size, data or b"", refers_to, date)
                out.write(record)
                rows.append((path, offset, len(record), address, digest, "response" if refers_to is None else "revisit"))
                offset += len(record)
            if rows:
                yield pa.record_batch([*map(list, zip(*rows, strict=True))], [x.split()[0] for x in INDEX.split(", ")])
        if out is not None:
            out.close()

    rows = found.select("page", "url", "digest", "size", "refers_to", payload.alias("payload"))
    return write_table(rows.mapInArrow(write, INDEX), f"{folder}/index")


def _parse(record: bytes, page: str) -> dict:
    head, block = gzip.decompress(record).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = fields["WARC-Record-ID"][10:-1]
    return {
        page: int(number) if number else None,
        "url": fields["WARC-Target-URI"] if "WARC-Target-URI" in fields else "",
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
        "payload": None if revisit else payload,
    }


def read_records(selected: DataFrame, page: str = "page_id") -> DataFrame:
    """The records of the selected index rows: key, url, type, length and digest of the
    full payload, the page that a revisit refers to, and the payload of responses.

    Raises where a payload doesn't match its digest.
    """
    schema = pa.schema(
        [(page, pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
        + [("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def fetch(path: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
        first, last = ranges[0][0], max(offset + length for offset, length in ranges)
        with files.open_ranges(path) as source:
            data = source.read_at(last - first, first)
        return pa.RecordBatch.from_pylist([_parse(data[o - first : o - first + n], page) for o, n in ranges], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ranges, end = None, [], 0
        for batch in batches:
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ranges and (path != current or offset > end + GAP or offset + length - ranges[0][0] > READ_BYTES):
                    yield fetch(current, ranges)
                    ranges = []
                current, end = path, offset + length
                ranges.append((offset, length))
        if ranges:
            yield fetch(current, ranges)

    placed = selected.select("path", "offset", "length")
    # The index is tiny beside the records, so tasks are dealt out by what they will read.
    tasks = 1 + (placed.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    placed = placed.repartitionByRange(tasks, "path", "offset")
    return placed.sortWithinPartitions("path", "offset").mapInArrow(read, f"`{page}` long, {RECORD}")

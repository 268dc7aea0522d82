"""Web archives (WARC) of captured pages: writing with de-duplicated payloads,
and reading with reassembly of segmented records.

A long response is stored as a first segment and continuation records, which
may lie in other files.  The reader groups segments by the record they continue,
puts them in the order of their numbers, checks the stated total length, and
decodes the chunked transfer framing of the body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_END = b"\r\n\r\n"
_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
# A record is at most a segment and its header lines, which bounds every file.
_RECORDS_PER_FILE = 1500

_SEGMENTS = "origin string, segment int, total bigint, record_type string, page_id bigint, refers_to bigint, url string, payload_digest string, block binary"
_PAGES = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary, problem string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(block: bytes, **fields) -> bytes:
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + _END + block


def _chunked(payload: bytes, size: int) -> bytes:
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_revisit: int = 0, segment_bytes: int = 16 << 10, chunk_bytes: int = 4 << 10,
) -> None:
    """Store one record for each row of ``pages`` below ``path``, in gzip files.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at
    least ``least_revisit`` bytes the one with the smallest key is a response and
    the others are revisits of it; rows that repeat the key too are responses
    as well.  ``key`` must be an integer column; a null key is never the smallest.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("bigint").alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("_sum", F.sha1("payload"))
    firsts = rows.where(F.octet_length("payload") >= least_revisit).groupBy("_sum").agg(F.min("page_id").alias("first"))
    rows = rows.join(firsts, "_sum", "left").drop("_sum")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row in range(batch.num_rows):
                page, address, payload, first = (batch.column(n)[row].as_py() for n in ("page_id", "url", "payload", "first"))
                number += 1
                name = f"<urn:capture:{part}:{number}>"
                target = " ".join(address.split()) if address else None
                fields = {"WARC_Date": "1970-01-01T00:00:00Z", "WARC_Target_URI": target, "Page_ID": page, "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}"}
                if first is not None and first != page:
                    block = _STATUS + b"Content-Length: %d" % len(payload) + _END
                    out = [_record(block, WARC_Type="revisit", WARC_Record_ID=name, Refers_To_Page_ID=first, **fields)]
                else:
                    block = _STATUS + b"Transfer-Encoding: chunked" + _END + _chunked(payload, chunk_bytes)
                    cut = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                    out = [_record(cut[0], WARC_Type="response", WARC_Record_ID=name, WARC_Segment_Number=1 if len(cut) > 1 else None, **fields)]
                    for i, piece in enumerate(cut[1:], 2):
                        total = len(block) if i == len(cut) else None
                        out.append(
                            _record(
                                piece, WARC_Type="continuation", WARC_Record_ID=f"{name[:-1]}:{i}>", WARC_Segment_Origin_ID=name,
                                WARC_Segment_Number=i, WARC_Segment_Total_Length=total,
                            )
                        )
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    # Spark's text writer stores the bytes as they are and ends each record as the format asks.
    stored = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    options = {"lineSep": _END.decode(), "maxRecordsPerFile": _RECORDS_PER_FILE, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    stored.write.options(**options).text(path)


def _parsed(raw: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(raw):
        head = raw.index(_END, at)
        fields = dict(line.split(": ", 1) for line in raw[at:head].decode().split("\r\n")[1:])
        begin, size = head + len(_END), int(fields["Content-Length"])
        number = {k: int(fields[k]) if k in fields else None for k in ("WARC-Segment-Total-Length", "Page-ID", "Refers-To-Page-ID")}
        yield (
            fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), int(fields.get("WARC-Segment-Number", 0)), number["WARC-Segment-Total-Length"],
            fields["WARC-Type"], number["Page-ID"], number["Refers-To-Page-ID"], fields.get("WARC-Target-URI"),
            fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, raw[begin : begin + size],
        )
        at = begin + size + len(_END)


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) < size:
            raise ValueError("a chunk is cut off")
        at = line + 4 + size


def reassemble(segments: list[dict]) -> tuple[int, bytes | None]:
    """Payload size and payload of a record from its segments in any order; a
    revisit has no payload of its own.  Raises ``ValueError`` for what is missing."""
    segments = sorted(segments, key=lambda s: s["segment"])
    numbers = [s["segment"] for s in segments]
    block = b"".join(s["block"] for s in segments)
    if numbers != [0]:
        if numbers != list(range(1, len(numbers) + 1)) or segments[-1]["total"] is None:
            raise ValueError(f"segments {numbers} are not complete")
        if segments[-1]["total"] != len(block):
            raise ValueError(f"{len(block)} bytes instead of {segments[-1]['total']}")
    head, _, body = block.partition(_END)
    fields = dict(line.lower().split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if segments[0]["record_type"] == "revisit":
        return int(fields["content-length"]), None
    payload = _unchunked(body) if fields.get("transfer-encoding") == "chunked" else body
    return len(payload), payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each captured page: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes, payload (null for a revisit) and problem.

    ``problem`` says what is wrong with a record whose segments are incomplete,
    whose length or digest doesn't hold, or whose framing is broken; its payload
    and payload_bytes are null.
    """

    def parse(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _SEGMENTS.split(", ")]
        types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
        for batch in batches:
            for content in batch.column("content"):
                rows = list(zip(*(r for r in _parsed(gzip.decompress(content.as_buffer())) if (r[1] > 0) == segmented)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, types[f.split()[1]]) for c, f in zip(rows, _SEGMENTS.split(", "))], names=names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "bigint" else pa.binary() if t == "binary" else pa.string()) for n, t in (f.split() for f in _PAGES.split(", "))])
        for batch in batches:
            for row in range(batch.num_rows):
                segments = batch.column("segments")[row].as_py()
                first = min(segments, key=lambda s: s["segment"])
                out = {n: first[n] for n in ("page_id", "url", "record_type", "refers_to", "payload_digest")}
                try:
                    size, payload = reassemble(segments)
                    if payload is not None and payload_digest(payload) != first["payload_digest"]:
                        raise ValueError("the digest does not hold")
                    out |= {"payload_bytes": size, "payload": payload, "problem": None}
                except (ValueError, KeyError) as error:
                    out |= {"payload_bytes": None, "payload": None, "problem": str(error) or "broken record"}
                yield pa.RecordBatch.from_pylist([out], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    fields = F.struct(*[f.split()[0] for f in _SEGMENTS.split(", ")[1:]])
    # Only segments have to meet; whole records are decoded where they are read.
    whole = files.mapInArrow(partial(parse, segmented=False), _SEGMENTS).select(F.array(fields).alias("segments"))
    split = files.mapInArrow(partial(parse, segmented=True), _SEGMENTS).groupBy("origin").agg(F.collect_list(fields).alias("segments"))
    return whole.union(split.select("segments")).mapInArrow(join, _PAGES)

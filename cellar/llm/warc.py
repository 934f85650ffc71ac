"""WARC archives: writing with revisit records, and a reader that salvages what is left of damaged files.

Archives are written as one gzip member per record through Spark's text writer,
so they land on any file system that Spark knows and a retried task leaves no
doubled records. Its lines hold some members each, and its line separator is an
empty gzip member, which readers of such files pass over.

The reader takes compressed and plain records. Where a record fails a check it
searches on for the next gzip member or version line that holds a valid record,
and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.batches import by_text_size

MEMBER = b"\x1f\x8b\x08"
NOTHING = gzip.compress(b"", mtime=0)
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
#: Lines of each archive. One line holds the records of about a megabyte of pages.
LINES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: What the reader returns: ``kind`` is "record" or "gap".
FOUND = ("kind string, file string, start bigint, length bigint, reason string, record_type string, record_id string, "
         "target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary")


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record(page: int | None, url: str | None, payload: bytes, sha1: bytes, latest: int | None, date: str) -> bytes:
    """One WARC record; a page that isn't the ``latest`` of its payload refers to that one and has no payload."""
    revisit = page != latest
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        # No white space or control characters reach the header.
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{_base32(sha1)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{latest}>"}
    block = http.encode() + (b"" if revisit else payload)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _joined(members: list[bytes], limit: int) -> Iterator[bytes]:
    """The members in order, joined up to ``limit`` bytes."""
    held, size = [], 0
    for m in members:
        if held and size + len(m) > limit:
            yield b"".join(held)
            held, size = [], 0
        held.append(m)
        size += len(m)
    yield b"".join(held)


def write_archives(pages: DataFrame, path: str, file_bytes: int = 64 << 20) -> None:
    """Write one record per row of (page_id, url, html) as gzipped WARC files in the new folder ``path``.

    The payload is the html in UTF-8; a null html is an empty payload. Of the
    pages with equal payloads, that with the largest page_id is stored as a
    response and the others as revisits that refer to it; rows that repeat that
    page_id are stored as responses too. A null page_id ranks below all others.
    Files hold at most about ``file_bytes`` bytes, or one record if that is larger. Other columns are ignored.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    # Digests and ids alone decide what is stored; a very common payload is pre-aggregated.
    latest = rows.groupBy("sha1").agg(F.max("page_id").alias("latest"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = size = 0
        for batch in by_text_size(batches, "payload"):
            columns = [batch.column(batch.schema.get_field_index(c)).to_pylist()
                       for c in ("page_id", "url", "payload", "sha1", "latest")]
            members = [gzip.compress(_record(*row, date), mtime=0) for row in zip(*columns)]
            for line in _joined(members, file_bytes):
                if lines and size + len(line) > file_bytes:
                    # Spark begins a file after so many lines. Empty ones fill up this file.
                    yield pa.RecordBatch.from_arrays([pa.array([b""] * (LINES - lines), pa.binary())], names=["members"])
                    lines = size = 0
                yield pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], names=["members"])
                lines, size = (lines + 1, size + len(line)) if lines + 1 < LINES else (0, 0)

    packed = rows.join(latest, "sha1").mapInArrow(pack, "members binary")
    (packed.select(F.col("members").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", NOTHING.decode("latin-1")).option("maxRecordsPerFile", LINES).text(path))


def _parse(data: memoryview | bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` and where it ends. Raises ValueError, with the reason, if it isn't whole."""
    data = memoryview(data)
    if not VERSION_LINE.match(data, start):
        raise ValueError("no version line")
    # A header may be of any length, but the next record's version line isn't in it.
    stop = re.search(rb"\r\n(?:\r\n|(WARC/\d+\.\d+\r\n))", data[start:])
    if stop is None or stop[1]:
        raise ValueError("unfinished header")
    head_end = stop.start()
    lines = bytes(data[start:start + head_end]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not re.fullmatch(r"\d{1,18}", length := fields.get("content-length", ""), re.ASCII):
        raise ValueError("no content length")
    begin = start + head_end + 4
    end = begin + int(length)
    if bytes(data[end:end + 4]) != b"\r\n\r\n":
        raise ValueError("record is cut or has another length")
    payload, whole = data[begin:end], None
    if fields.get("content-type", "").startswith("application/http"):
        cut = re.search(rb"\r\n\r\n", payload)
        http = bytes(payload[:cut.start()] if cut else payload).decode("latin-1")
        whole = re.search(r"\r\ncontent-length:\s*(\d{1,18})\s*(\r|$)", http, re.I | re.ASCII)
        payload = payload[cut.end():] if cut else payload[:0]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        own = _base32(hashlib.sha1(payload).digest())
        if digest and len(digest) == 32 and digest != own:
            raise ValueError("payload digest differs")
        digest = own
    size = int(whole[1]) if whole and kind == "revisit" else len(payload)
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload}, end + 4


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """What the gzip member at ``start`` holds and where it ends. Raises ValueError, with the reason, if it can't be unpacked."""
    unpack, parts, end = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof and end < len(data):
            # Small steps, as what follows the member is copied with the last one.
            parts.append(unpack.decompress(data[end:end + (1 << 14)]))
            end = min(end + (1 << 14), len(data))
            if parts[0] and not parts[0].startswith(b"WARC/"):
                raise ValueError("member holds no record")
    except zlib.error as e:
        raise ValueError("damaged member") from e
    if not unpack.eof:
        raise ValueError("member is cut")
    return b"".join(parts), end - len(unpack.unused_data)


def _members_records(data: memoryview, start: int) -> tuple[list[dict], int]:
    """All that :func:`salvage` finds in the gzip member at ``start``, and where the member ends.

    The member's bytes count for the first find and the others have no length, as the parts of a member have no place in the file.
    """
    text, end = _member(data, start)
    found = list(salvage(text, packed=False))
    if found and all(x["kind"] == "gap" for x in found):
        raise ValueError(found[0]["reason"])
    return [{**x, "start": start, "length": 0 if n else end - start} for n, x in enumerate(found)], end


def salvage(content: bytes, packed: bool = True) -> Iterator[dict]:
    """The records of an archive in order, and the gaps between them: dicts with the fields of ``FOUND``.

    A gzip member may hold any number of records. ``packed=False`` reads content without gzip members.
    """
    data = memoryview(content)
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            if packed and data[at:at + 3] == MEMBER:
                found, end = _members_records(data, at)
            else:
                record, end = _parse(data, at)
                found = [{"kind": "record", "start": at, "length": end - at, **record}]
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            member = content.find(MEMBER, at + 1) if packed else -1
            line = VERSION_LINE.search(content, at + 1, member + 10 if member >= 0 else len(content))
            at = min((x for x in (member, line.start() if line else -1) if x >= 0), default=len(data))
            continue
        if gap is not None:
            yield {"kind": "gap", "start": gap, "length": at - gap, "reason": reason}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"kind": "gap", "start": gap, "length": len(data) - gap, "reason": reason}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, with the columns of ``FOUND``.

    A gap is a stretch of a file that holds no valid record: its start, length
    and the first reason. Empty files give nothing. ``payloads=False`` leaves
    the payload column null; its digest is checked all the same. A file is
    read by one task, whole, so it must fit its memory; Spark reads none over 2 GB.
    """
    names = [f.split()[0] for f in FOUND.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = spark.createDataFrame([], FOUND).schema
    types = [{"bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string()) for f in schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(found: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x.get(n) for x in found], t) for n, t in zip(names, types)],
                                              names=names)

        for batch in by_text_size(batches, "content", 1):
            held, size = [], 0
            for x in salvage(batch.column(1)[0].as_py()):
                x["file"] = batch.column(0)[0].as_py()
                x["payload"] = bytes(x["payload"]) if payloads and "payload" in x else None
                held.append(x)
                size += len(x["payload"] or b"") + 500
                if size > 8 << 20:
                    yield pack(held)
                    held, size = [], 0
            if held:
                yield pack(held)

    return files.mapInArrow(read, schema)


def stored_pages(found: DataFrame) -> DataFrame:
    """Per page record of :func:`read_archives`: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    def number(name: str):
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")

    return found.where("kind = 'record'").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))

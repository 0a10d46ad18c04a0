"""WARC archives with a two-level capture index.

Captures are written as WARC records, one gzip member each. The index sorts
them by reversed-host URL key into compressed blocks and keeps a sparse
directory of the blocks' first keys. A lookup binary-searches the directory,
reads one block, binary-searches its lines, and range-reads the record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import create, read_range
from starmart.session import materialize, scratch_path

ARCHIVE_BYTES = 256_000_000
BLOCK_LINES = 500
RANGE_LINES = 100_000
CAPTURE_DATE = "1970-01-01T00:00:00Z"
PAYLOAD_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str) -> str:
    """Sort key of a URL: host labels reversed and lower-cased, then path and query.

    ``http://www.example.com/a?b`` gives ``com,example,www)/a?b``. Text without
    ``://`` keeps its order after an empty host.
    """
    head, mark, rest = url.partition("://")
    if not mark:
        return ")" + quote(url, safe="/?=&%;,:@+$!*'()~")
    host, path = re.fullmatch(r"([^/?#]*)(.*)", rest, re.DOTALL).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + quote(path.partition("#")[0] or "/", safe="/?=&%;,:@+$!*'()~")


def capture_key(url: str | None, capture: int | None) -> str:
    """Key of one capture of a URL: its URL key, then the capture number; null numbers come first."""
    return f"{url_key(url or '')} {'-' if capture is None else format(capture + 2**63, '020d')}"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(url: str, capture: int | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the capture which has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {PAYLOAD_TYPE}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:capture:{'' if capture is None else capture}>",
        f"WARC-Date: {CAPTURE_DATE}",
        f"WARC-Target-URI: {quote(url, safe='/?#=&%;,:@+$!*()~[]')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:capture:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """Fields of a record: capture, type, refers_to, payload, its digest and full length."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    number = lambda name: (found := fields.get(name, "").removeprefix("<urn:capture:").rstrip(">")) and int(found) or (0 if found == "0" else None)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record of capture {fields['WARC-Record-ID']}")
    return {"capture": number("WARC-Record-ID"), "type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload, "digest": digest, "length": length}


def write_archives(pages: DataFrame, folder: str, smallest_shared: int = 0, capture: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row under ``folder`` and return where each one lies.

    Of rows with equal payloads of at least ``smallest_shared`` bytes, the one with
    the largest capture number keeps the payload and the others refer to it. Rows
    that repeat that number with the same payload keep it too. Null payloads count
    as empty, null URLs as empty text. Every task writes files of its own name, so a
    task that runs again leaves only files that no returned row names.
    """
    rows = pages.select(F.col(capture).alias("capture"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= smallest_shared)
        .groupBy("digest")
        .agg(F.max("capture").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "holder")
    )
    refers_to = F.when(F.col("capture").eqNullSafe(F.col("holder")), None).otherwise(F.col("holder")).alias("refers_to")
    joined = rows.join(shared, "digest", "left").select("capture", "url", "payload", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for number, address, text, holder in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if out is None:
                    name, offset = f"{folder}/archive-{uuid.uuid4().hex}.warc.gz", 0
                    out = create(name)
                raw = text.encode()
                member = gzip.compress(record(address, number, raw, payload_digest(raw), holder), 4, mtime=0)
                out.write(member)
                found.append({"key": capture_key(address, number), "file": name, "offset": offset, "length": len(member)})
                offset += len(member)
                if offset >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(found, schema=places)
        if out is not None:
            out.close()

    places = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    return materialize(joined.mapInArrow(write, "key string, file string, offset long, length long"), "archive-records")


def write_index(records: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the sorted index of ``records`` and return the first key and file of each of its ranges.

    Each range has one file of compressed blocks and one small directory file. The
    list has one entry for each range of about 100,000 captures.
    """
    ranges = max(1, min(20_000, records.count() // RANGE_LINES + 1))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, directory, lines, offset = f"{folder}/index-{uuid.uuid4().hex}", None, [], [], 0

        def close_block() -> None:
            nonlocal lines, offset
            block = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(block)
            directory.append(f"{lines[0].partition(chr(9))[0]}\t{offset}\t{len(block)}")
            lines, offset = [], offset + len(block)

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                out = out or create(f"{name}.blocks")
                lines.append("\t".join(map(str, row)))
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is None:
            return
        if lines:
            close_block()
        out.close()
        with create(f"{name}.directory") as small:
            small.write("\n".join(directory).encode())
        yield pa.RecordBatch.from_pylist([{"first": directory[0].partition("\t")[0], "name": name, "size": sum(len(line.encode()) + 1 for line in directory) - 1}])

    ordered = records.select("key", "file", "offset", "length").repartitionByRange(ranges, "key").sortWithinPartitions("key", "file", "offset")
    written = ordered.mapInArrow(write, "first string, name string, size long").collect()
    return sorted((row.first, f"{row.name}\t{row.size}") for row in written)


@lru_cache(maxsize=16)
def read_directory(name: str) -> tuple[list[str], list[tuple[int, int]]]:
    """First key, and offset and length, of each block of an index range."""
    path, _, size = name.partition("\t")
    lines = [line.split("\t") for line in read_range(f"{path}.directory", 0, int(size)).decode().split("\n")]
    return [first for first, _, _ in lines], [(int(offset), int(length)) for _, offset, length in lines]


@lru_cache(maxsize=16)
def read_block(name: str, offset: int, length: int) -> tuple[list[str], list[list[str]]]:
    """Keys and lines of one index block."""
    lines = [line.split("\t") for line in gzip.decompress(read_range(f"{name.partition(chr(9))[0]}.blocks", offset, length)).decode().split("\n")]
    return [line[0] for line in lines], lines


def find(index: list[tuple[str, str]], key: str) -> Iterator[tuple[str, int, int]]:
    """File, offset and length of every record with exactly this capture key."""
    firsts = [first for first, _ in index]
    at = max(0, bisect_left(firsts, key) - 1)
    while at < len(index) and firsts[at] <= key:
        starts, places = read_directory(index[at][1])
        block = max(0, bisect_left(starts, key) - 1)
        while block < len(starts) and starts[block] <= key:
            keys, lines = read_block(index[at][1], *places[block])
            for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                yield line[1], int(line[2]), int(line[3])
            block += 1
        at += 1


def read_captures(wanted: DataFrame, index: list[tuple[str, str]], capture: str = "page_id", url: str = "url") -> DataFrame:
    """Look up captures by URL and number in the index and read their records from the archives.

    Returns the fields of each record found; equal requests count once, and a
    request without a record returns nothing.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, address in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for place in find(index, capture_key(address, number)):
                    found.append(parsed(gzip.decompress(read_range(*place))))
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in fields.names} for row in found], schema=fields)

    fields = pa.schema([("capture", pa.int64()), ("length", pa.int64()), ("digest", pa.string()), ("type", pa.string()), ("refers_to", pa.int64())])
    requests = wanted.select(F.col(capture).cast("long").alias("capture"), F.coalesce(url, F.lit("")).alias("url")).distinct()
    host = F.reverse(F.split(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), r"\."))
    nearby = requests.repartitionByRange(host, "url", "capture").sortWithinPartitions(host, "url", "capture")
    return nearby.mapInArrow(read, "capture long, length long, digest string, type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives, index them, and read every page's record back through the index.

    One row per page: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``record_type`` and ``refers_to``. Files stay in the session's
    checkpoint folder.
    """
    folder = scratch_path(pages.sparkSession, "archives")
    index = write_index(write_archives(pages, folder), folder)
    return read_captures(pages, index).select(
        F.col("capture").alias("page_id"), F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to"
    )

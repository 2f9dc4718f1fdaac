"""Web archives (WARC): one gzip member per record, written and read in parallel.

A page whose payload an earlier page already has is stored as a revisit record.  A
reading task gets a range of bytes.  It looks for the gzip magic, takes a place for a
record if a WARC header decodes there, and owns the records that start in its range.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from condoflow.llm.record_files import one_each, open_file, record_files, write_records
from condoflow.session import settle

#: Shorter payloads are stored again instead of referring to an equal one.
MIN_REVISIT_BYTES = 100
RANGE_BYTES = 32 << 20
MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member.
EMPTY = zlib.compress(b"", wbits=31)

RECORD = (
    "path string, position long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id") -> None:
    """Write a record for every row of ``pages`` (id, ``url``, ``html``) to a new folder.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the smallest
    id is the response, and so are rows that repeat its id; the others revisit it.  A null
    ``html`` is an empty payload, a null ``url`` an empty address.  A null id revisits an
    equal page that has one, and is a response otherwise.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("rank"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long = rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    firsts = long.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("pages"))
    firsts = settle(firsts.filter("pages > 1 and first is not null").drop("pages"), "repeated-payloads")
    refers_to = F.when(F.col("rank").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).cast("string")
    rows = rows.join(firsts, "digest", "left").select("id", "url", "digest", refers_to.alias("refers_to"), "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([_member(date=date, **row) for row in part], pa.binary())], ["record"])

    write_records(rows.mapInArrow(run, "record binary"), "record", folder, end="\0")


def _member(id: str | None, url: str | None, digest: str, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """A record as a gzip member without its last byte, a zero that the writer adds as separator."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    member = zlib.compress(head.encode() + block + b"\r\n\r\n", wbits=31)
    # A member ends in its size; the last byte of that is zero below 16 MB.
    return (member if member[-1] == 0 else member + EMPTY)[:-1]


def read_members(file: BufferedReader, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of every record that starts in ``[start, end)``."""
    place, known = start, False
    while place < end:
        if not known:
            place = _find_magic(file, place, end)
        content, after = _decode(file, place) if place < end else (b"", end)
        if content:
            yield place, content
        known = after > place
        place = max(after, place + 1)


def _find_magic(file: BufferedReader, start: int, end: int) -> int:
    while start < end:
        file.seek(start)
        data = file.read(min(READ_BYTES, end - start) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found >= 0:
            return start + found
        start += READ_BYTES
    return end


def _decode(file: BufferedReader, place: int) -> tuple[bytes, int]:
    """The record at a place and where it ends; no content and the same place if there is none."""
    file.seek(place)
    decoder, parts, read = zlib.decompressobj(wbits=31), [], 0
    while not decoder.eof:
        data = file.read(READ_BYTES)
        read += len(data)
        try:
            parts.append(decoder.decompress(data))
        except zlib.error:
            return b"", place
        if not data or (parts[0] and not parts[0].startswith(b"WARC/")):
            return b"", place
    return b"".join(parts), place + read - len(decoder.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(content: bytes) -> tuple:
    """Type, id, address, reference, digest, full payload size and stored payload of a record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(http_head)
    kind = fields.get("warc-type")
    size = int(http.get("content-length", len(payload))) if kind == "revisit" else len(payload)
    names = ("warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest")
    return (kind, *(fields.get(name) for name in names), size, payload)


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the compressed archives in a folder, with the columns of ``RECORD``.

    A revisit has an empty ``payload``; its ``payload_bytes`` are those of the page it
    refers to.  Bytes between records that are no record are passed over.
    """
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = record_files(spark, folder).select("path", starts.alias("start"))
    names = [field.split()[0] for field in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with open_file(path) as file:
                    rows, held = [], 0
                    for place, content in read_members(file, start, start + range_bytes):
                        rows.append((path, place, *parse_record(content)))
                        held += len(content)
                        if held > range_bytes // 8:
                            yield _batch(rows, names, kinds)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows, names, kinds)

    return one_each(ranges).mapInArrow(run, RECORD)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)

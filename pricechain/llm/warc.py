"""Web archives (WARC 1.1): writing captures, reading records, putting captures together.

Each capture is written as three records: the request, the response or a
revisit of an equal response, and metadata. All three are gzip members of their
own, as archives have them. Spark writes them in rows of some megabytes, and
commits them with their task.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricechain.llm.byte_files import FILE_BYTES, read_files, write_rows
from pricechain.llm.store import fresh_folder, map_batches, written

LEAST_REVISITED = 100
PARTS = 64  # of a file
RECORD = ("path string, record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, nth int, "
          "fields map<string,string>, payload_bytes long, payload_sha256 string, payload binary")


def record_name(page: int, kind: str) -> str:
    """The record's identifier; equal pages and kinds have equal ones."""
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(f'{kind} {page}'.encode()).digest()[:16], version=4)}>"


def member(kind: str, name: str, date: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{key}: {value}\r\n" for key, value in lines.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _capture(row: dict, date: str) -> bytes:
    page, html = row["page_id"], row["html"] or b""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]) if row["url"] is not None else None
    revisits = None if row["source"] is None or row["source"] == page else row["source"]
    name = record_name(page, "response")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    about = {"WARC-Target-URI": url}
    reply = about | {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": "sha256:" + row["digest"]}
    if revisits is not None:
        reply |= {"WARC-Refers-To": record_name(revisits, "response"), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    notes = f"page-id: {page}\r\n" + (f"same-as-page: {revisits}\r\n" if revisits is not None else "")
    out = b"".join((
        member("request", record_name(page, "request"), date, about | {"WARC-Concurrent-To": name, "Content-Type": "application/http;msgtype=request"},
               f"GET {url or '/'} HTTP/1.1\r\n\r\n".encode()),
        member("response" if revisits is None else "revisit", name, date, reply, http + (html if revisits is None else b"")),
        member("metadata", record_name(page, "metadata"), date, about | {"WARC-Concurrent-To": name, "Content-Type": "application/warc-fields"}, notes.encode()),
    ))
    # A gzip member ends with its length; an empty one puts a zero byte there, which Spark writes as the row's ending.
    return (out if out[-1] == 0 else out + gzip.compress(b"", mtime=0))[:-1]


def _parts(batch: pa.RecordBatch, date: str, size: int) -> pa.RecordBatch:
    """The captures of some pages, put together to parts of about `size` bytes."""
    parts, part, total = [], [], 0
    for row in batch.to_pylist():
        part.append(_capture(row, date))
        total += len(part[-1])
        if total >= size:
            parts.append(b"\0".join(part))
            part, total = [], 0
    return pa.RecordBatch.from_pydict({"part": pa.array(parts + [b"\0".join(part)] * bool(part), pa.binary())})


def write_captures(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write pages (page_id, url, html) as archives under `path`.

    Of pages with equal html of 100 bytes or more, the one with the smallest
    page_id has a response record; the others revisit it. Missing html is an
    empty payload, a missing url is left out. Rows that repeat a page_id are
    all written; rows without one are not. A file takes up to about `file_bytes`;
    only very long pages, which are never split, make it larger.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    pages = pages.where("page_id is not null").withColumn("digest", F.sha2("html", 256))
    sources = pages.where(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("source"), F.count("*").alias("n"))
    # Written first: then Spark knows its size, and can split the pages of a very common digest.
    repeated = written(sources.where("n > 1").drop("n"), "repeated-pages")
    joined = pages.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "source")
    write_rows(map_batches(joined, lambda b: _parts(b, date, file_bytes // PARTS), "part binary"), path, "\0", PARTS)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an uncompressed stream: its headers, names in lower case, and its block."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _row(headers: dict[str, str], block: bytes) -> dict:
    kind = headers.get("warc-type", "")
    payload, fields = block, {}
    if "application/http" in headers.get("content-type", ""):
        head, _, payload = block.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("latin-1").split("\r\n")[1:] if ": " in line)
    elif headers.get("content-type") == "application/warc-fields":
        fields = dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split("\r\n") if ": " in line)
    revisit = kind == "revisit"
    return {
        "record_id": headers.get("warc-record-id"), "record_type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"), "fields": list(fields.items()),
        "payload_bytes": int(fields.get("Content-Length", 0)) if revisit else len(payload),
        "payload_sha256": headers.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under `path`. A revisit's payload size and digest are those that it names.

    Without `payloads`, these are read but not returned: their size and digest tell enough for an index.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                seen: Counter = Counter()
                rows, size = [], 0
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as stream:
                    for headers, block in parse(io.BufferedReader(stream, 1 << 18)):
                        key = (headers.get("warc-type") in ("response", "revisit"), headers.get("warc-record-id"))
                        seen[key] += 1
                        row = _row(headers, block) | {"path": file, "nth": seen[key]}
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, path).mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: its record with the request and the metadata that name it as concurrent.

    Both are found by identifier, so the three may stand in any order and in
    different files. Where an identifier repeats, the first records of a file are
    put together, then its second ones. A request or metadata may be missing, and
    is null then.
    """
    replies = records.where("record_type in ('response', 'revisit')").withColumn("capture", F.col("record_id"))
    repeated = replies.groupBy("capture").count().where("count > 1").select("capture", F.lit(True).alias("repeated"))

    def placed(rows: DataFrame) -> DataFrame:
        """Only repeated identifiers need the file and the number within it."""
        return rows.join(repeated, "capture", "left").withColumns({"path": F.when(F.col("repeated"), F.col("path")).otherwise(""),
                                                                   "nth": F.when(F.col("repeated"), F.col("nth")).otherwise(0)})

    beside = placed(records.where("concurrent_to is not null").withColumn("capture", F.col("concurrent_to"))).groupBy("path", "capture", "nth").agg(
        *(F.first(F.when(F.col("record_type") == kind, F.struct("record_id", "target_uri", "fields")), ignorenulls=True).alias(kind)
          for kind in ("request", "metadata")))
    return placed(replies).join(beside, ["path", "capture", "nth"], "left").select(
        "target_uri", "request", F.struct("record_id", "record_type", "refers_to", "fields", "payload_bytes", "payload_sha256", "payload").alias("response"), "metadata")


def round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder and tell what was read back.

    Returns page_id, payload_bytes, payload_digest (SHA-256 of the full
    payload), record_type, and refers_to: the page that a revisit stands for.
    """
    path = fresh_folder(pages.sparkSession, "archives")
    write_captures(pages, path)
    records = written(read_records(pages.sparkSession, path, payloads=False), "records")
    return captures(records).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_sha256").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.when(F.col("response.record_type") == "revisit", F.col("metadata.fields")["same-as-page"].cast("long")).alias("refers_to"))

"""WARC archives of web pages, read back through an index of their records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linework.llm.tables import key_filter, mark_matches, table
from linework.session import new_work_dir, saved

MAX_FILE_BYTES = 1 << 30
# Ranges are read as one when at most this far apart, up to this many bytes.
MAX_GAP, MAX_READ = 1 << 16, 1 << 24
# Pages whose contents are held in Python at a time.
SLICE_ROWS = 500

INDEX = pa.schema({"file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "page_id": pa.int64(), "url": pa.string(), "payload_digest": pa.string()})
RECORD = pa.schema({
    "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
})


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, the form of digests in WARC headers."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), *digits)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP header of its page but no payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """A record's fields; the payload of a response is digested anew."""
    data = zlib.decompress(member, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the index.

    ``folder`` is on storage that all executors share. Null html counts as empty. Of rows with equal
    payloads of at least ``min_revisit_bytes``, those with the largest page_id are responses and the
    others revisit it; smaller payloads are always responses, and so are rows without a page_id. The
    index names file, offset, length, URL and digest of each record. Each task writes files of its
    own, and only those of tasks that ended are in the index, so a repeated task does no harm.

    Which pages are revisits is decided on ids and digests. Only copies, and a few pages that a filter
    can't tell from them, are shuffled with their contents, by page_id; all others are written where read.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    digests = saved(rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest"), "page-digests")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(digests.join(kept, "digest").where("refers_to != page_id").distinct(), "revisits")
    marked = mark_matches(rows, [F.col("page_id"), F.col("digest")], key_filter(revisits.select("page_id", "digest")), "maybe")
    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    alone = marked.where("not maybe").withColumn("refers_to", F.lit(None).cast("long")).select(*columns)
    rows = alone.unionByName(marked.where("maybe").join(revisits, ["page_id", "digest"], "left").select(*columns))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, "", 0
        try:
            for part in (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS)):
                index = []
                for page_id, url, data, digest, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                    if out is None or offset > MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        system, path = FileSystem.from_uri(name)
                        system.create_dir(path.rpartition("/")[0], recursive=True)
                        out = system.open_output_stream(path, compression=None)
                    record = record_bytes(page_id, url, data, digest, refers_to, date)
                    out.write(record)
                    index.append((name, offset, len(record), page_id, url, digest))
                    offset += len(record)
                yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, x)) for x in index], INDEX)
        finally:
            if out is not None:
                out.close()

    return saved(rows.mapInArrow(run, from_arrow_schema(INDEX)), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the rows of ``index`` name.

    Each task takes a stretch of the archives in order, and neighbouring records are fetched by one
    read, with small gaps between them. Files without a selected record are never opened.
    """
    tasks = max(1, -(-(index.agg(F.sum("length")).first()[0] or 0) // MAX_READ))  # by bytes to read, not by the index's size
    ranges = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fetch(file: str, spans: list[tuple[int, int]]) -> pa.RecordBatch:
            system, path = FileSystem.from_uri(file)
            first, last = spans[0][0], spans[-1][0] + spans[-1][1]
            with system.open_input_file(path) as source:
                data = source.read_at(last - first, first)
            return pa.RecordBatch.from_pylist([parse_record(data[at - first : at - first + n]) for at, n in spans], RECORD)

        held, now = [], None
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (file != now or offset - sum(held[-1]) > MAX_GAP or offset + length - held[0][0] > MAX_READ):
                    yield fetch(now, held)
                    held = []
                held.append((offset, length))
                now = file
        if held:
            yield fetch(now, held)

    return ranges.mapInArrow(run, from_arrow_schema(RECORD))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back: its type, digest and what it revisits."""
    index = write_archives(table(spark, folder, "pages"), new_work_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

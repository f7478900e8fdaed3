"""Writes web pages as WARC archives and reads archives back as a table of chunks.

A payload longer than ``CHUNK_CHARS`` characters is written as several records, as the
format's segmentation rules have it: a response and its continuations.  Pages are
cut by Spark expressions before Python sees them, so neither writing nor reading
holds a whole long record there.  Reading yields one row per record id and chunk number, with the length and digest of the
payload up to the end of that chunk; the last chunk's are those of the payload.

Pages with equal long payloads are stored once, in the response of the largest
``page_id``; the others become revisit records, which refer to it.

Archives are written and read by Spark's own text source, so they can lie in any
store that Spark can use.  They are compressed as a whole with gzip.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .tables import read_corpus

CHUNK_CHARS = 1 << 18
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("page_id long, chunk int, last boolean, record_type string, refers_to long, url string, "
                "payload binary, payload_bytes long, payload_digest string")

_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def _record(headers: dict[str, object], block: str) -> str:
    """One WARC record without its final line feed, which the text source adds."""
    headers["Content-Length"] = len(block.encode())
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n{block}\r\n\r"


def chunk_record(row: dict, archive: str, date: str) -> str:
    """The record of one chunk of a page: a revisit, a response or one of its continuations."""
    def record_id(page_id, chunk=0):
        return f"<urn:x-{archive}:{'' if page_id is None else page_id}{f':{chunk}' if chunk else ''}>"

    own, chunk, count = record_id(row["page_id"]), row["chunk"], row["chunks"]
    url = _NOT_IN_URI.sub(lambda c: f"%{ord(c[0]):02X}", row["url"] or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    first = {"WARC-Payload-Digest": f"sha1:{row['digest']}", "Content-Type": "application/http; msgtype=response"}
    if row["original"] is not None:
        return _record({"WARC-Type": "revisit", "WARC-Record-ID": own, **common, **first, "WARC-Profile": REVISIT_PROFILE,
                        "WARC-Refers-To": record_id(row["original"])}, http)
    segment = {"WARC-Segment-Number": chunk + 1} if count > 1 else {}
    if not chunk:
        return _record({"WARC-Type": "response", "WARC-Record-ID": own, **common, **first, **segment}, http + row["block"])
    segment["WARC-Segment-Origin-ID"] = own
    if chunk == count - 1:
        segment["WARC-Segment-Total-Length"] = row["bytes"] + len(http)
    return _record({"WARC-Type": "continuation", "WARC-Record-ID": record_id(row["page_id"], chunk), **common, **segment}, row["block"])


def write_archives(pages: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes ``page_id, url, html`` to new archives in the folder ``path``; a NULL html is an empty payload.

    Repeated rows are written as often as they occur.  A page with a NULL id is
    always a response, and is never referred to.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                         F.sha1(html.cast("binary")).alias("digest"))
    long = pages.filter((F.col("bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "bytes", "digest")
    originals = (long.groupBy("digest", "bytes").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
                 .filter("least < original").drop("least"))
    revisits = long.join(originals, ["digest", "bytes"]).filter("page_id < original").distinct()
    archive, date = f"archive-{uuid.uuid4().hex}", dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.astype({"page_id": "Int64", "original": "Int64"}).astype(object)
            records, held = [], 0
            for row in batch.where(batch.notna(), None).to_dict("records"):
                records.append(chunk_record(row, archive, date))
                held += len(records[-1])
                if held > 16 * CHUNK_CHARS:
                    yield pd.DataFrame({"value": records})
                    records, held = [], 0
            if records:
                yield pd.DataFrame({"value": records})

    # The chunks of a page stay together and in order, as nothing is shuffled after they are cut.
    starts = F.sequence(F.lit(0), F.greatest(F.char_length("html") - 1, F.lit(0)), F.lit(chunk_chars))
    blocks = F.when(F.col("original").isNull(), F.transform(starts, lambda at: F.col("html").substr(at + 1, F.lit(chunk_chars))))
    (pages.join(revisits, ["page_id", "digest", "bytes"], "left")
     .withColumn("blocks", F.coalesce(blocks, F.array(F.lit(""))))
     .select("page_id", "url", "bytes", "digest", "original", F.size("blocks").alias("chunks"), F.posexplode("blocks").alias("chunk", "block"))
     .mapInPandas(serialise, "value string")
     .write.option("compression", "gzip").option("lineSep", "\n").text(path))


class RecordReader:
    """Turns the lines of archives, fed in order, into chunk rows."""

    def __init__(self):
        self.headers: dict[str, str] | None = None
        self.block: list[bytes] = []
        self.missing = 0
        self.page: dict = {}

    def feed(self, line: bytes) -> dict | None:
        """Takes one line without its line feed; returns a row when that ends a record."""
        if self.missing:
            self.block.append(line)
            self.missing -= min(self.missing, len(line) + 1)
            if not self.missing:
                return self._row(b"\n".join(self.block)[:-1])  # the carriage return after the block
        elif self.headers is None:
            if line.startswith(b"WARC/"):
                self.headers = {}
        elif line == b"\r":
            self.block, self.missing = [], int(self.headers["content-length"]) + 2
        else:
            name, _, value = line.decode().partition(":")
            self.headers[name.lower()] = value.strip()
        return None

    def _row(self, block: bytes) -> dict:
        headers, self.headers = self.headers, None
        kind, number = headers["warc-type"], int(headers.get("warc-segment-number", 1))
        if kind != "continuation":
            http, _, block = block.partition(b"\r\n\r\n")
            length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            self.page = {"page_id": page_of(headers["warc-record-id"]), "record_type": kind, "url": headers["warc-target-uri"],
                         "refers_to": page_of(headers.get("warc-refers-to")), "length": length, "seen": 0, "digest": hashlib.sha1()}
        page = self.page
        page["digest"].update(block)
        page["seen"] += len(block)
        revisit = kind == "revisit"
        return {"page_id": page["page_id"], "chunk": number - 1, "last": revisit or page["seen"] == page["length"],
                "record_type": page["record_type"], "refers_to": page["refers_to"], "url": page["url"], "payload": block,
                "payload_bytes": page["length"] if revisit else page["seen"],
                "payload_digest": headers["warc-payload-digest"].partition(":")[2] if revisit else page["digest"].hexdigest()}


def page_of(record_id: str | None) -> int | None:
    number = record_id.strip("<>").split(":")[2] if record_id else ""
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record id and chunk number of the archives that ``write_archives`` made in ``path``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the payload up to the end
    of the chunk, computed from the archive; a revisit has those of the page it refers to.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, columns = RecordReader(), [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
        for batch in batches:
            rows, held = [], 0
            for line in batch["value"]:
                if row := reader.feed(line):
                    rows.append(row)
                    held += len(row["payload"])
                    if held > 16 * CHUNK_CHARS:
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    # A gzip file is never split, so a task sees whole archives, line after line.
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInPandas(parse, CHUNK_SCHEMA)


def archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, reads the archives back and tells how each page is stored there."""
    path = work_dir(spark, "warc")
    write_archives(read_corpus(spark, root, "pages"), path)
    return (read_archives(spark, path).filter("last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))

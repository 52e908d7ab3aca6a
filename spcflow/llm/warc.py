"""WARC archives: writing captures, reading records, and assembling transactions.

A capture is written as three records: the request, the response (or a revisit that points
to the capture that holds the same payload), and metadata. Archives are gzipped record by
record. Records read back are joined through their concurrent-to identifiers into one
nested row per capture.

Payloads of at least ``REVISIT_BYTES`` are stored once, in the capture with the largest
page_id; rows that repeat a page are told apart by number, and the first is stored. A NULL
html is an empty payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spcflow.llm.worker import AttemptFile, bound_batches, shared_file
from spcflow.session import materialize, run_folder

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("warc_type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
          "http_header string, fields map<string,string>, payload binary, payload_bytes long, payload_digest string")


def record_bytes(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items() if v is not None),
             f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode("utf-8") + block + b"\r\n\r\n", compresslevel=5, mtime=0)


def identifier(*key: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key))}>"


def capture_records(page_id: int | None, copy: int, url: str | None, payload: bytes, original: int | None,
                    is_revisit: bool, date: str) -> Iterator[bytes]:
    """The records of one capture; ``original`` is the page that holds a revisit's payload."""
    url = " ".join((url or "about:blank").split())
    own = identifier(page_id, copy)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    common = {"WARC-Target-URI": url, "WARC-Date": date}
    try:
        parts = urlsplit(url)
        path, host = parts.path or "/", parts.netloc
    except ValueError:
        path, host = "/", ""
    yield record_bytes("request", {"WARC-Record-ID": identifier(page_id, copy, "request"), "WARC-Concurrent-To": own,
                                   **common, "Content-Type": "application/http;msgtype=request"},
                       f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode())
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    yield record_bytes("revisit" if is_revisit else "response",
                       {"WARC-Record-ID": own, **common, "WARC-Payload-Digest": digest,
                        "WARC-Refers-To": identifier(original, 1) if is_revisit else None,
                        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
                        "Content-Type": "application/http;msgtype=response"}, answer if is_revisit else answer + payload)
    fields = {"page-id": page_id, "original-page-id": original if is_revisit else None}
    yield record_bytes("metadata", {"WARC-Record-ID": identifier(page_id, copy, "metadata"), "WARC-Concurrent-To": own,
                                    **common, "Content-Type": "application/warc-fields"},
                       "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode())


def planned_captures(pages: DataFrame) -> DataFrame:
    """Pages with their payload, copy number among repeated rows, and the page that stores it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    stored = materialize(rows.where(large).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "stored-payloads")
    copy = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    # Small payloads get a key of their own, so they spread evenly over the join.
    key = F.when(large, F.col("digest")).otherwise(F.concat(F.lit("small "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), "digest"))
    rows = rows.withColumn("copy", copy).withColumn("key", key).join(stored.withColumnRenamed("digest", "key").withColumn(
        "shared", F.lit(True)), "key", "left")
    first = F.col("page_id").eqNullSafe(F.col("original")) & (F.col("copy") == 1)
    return rows.select("page_id", "copy", "url", "payload", "original", (F.col("shared").isNotNull() & ~first).alias("revisit"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as captures dated ``date``; a row for each archive: path, captures."""
    bound_batches(pages.sparkSession)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, file, size, captures = TaskContext.get().partitionId(), 0, None, 0, 0
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples():
                if file is None:
                    path = f"{folder}/part-{part:06d}-{number:04d}.warc.gz"
                    file, size, captures, number = AttemptFile(path), 0, 0, number + 1
                for data in capture_records(row.page_id if row.page_id is None else int(row.page_id), int(row.copy), row.url, bytes(row.payload),
                                            None if row.original is None else int(row.original), row.revisit, date):
                    file.write(data)
                    size += len(data)
                captures += 1
                if size >= ARCHIVE_BYTES:
                    file.commit()
                    yield pd.DataFrame({"path": [path], "captures": [captures]})
                    file = None
        if file:
            file.commit()
            yield pd.DataFrame({"path": [path], "captures": [captures]})

    return materialize(planned_captures(pages).mapInPandas(write, "path string, captures long"), "archives")


def parsed_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def header_fields(text: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in text.decode("utf-8", "replace").splitlines() if ":" in x)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """The records of all archives (column ``path``). For a revisit, size and digest are those
    of the payload it stands for; for other records they are computed from what is stored."""
    bound_batches(archives.sparkSession)

    def rows(path: str) -> Iterator[tuple]:
        system, path = shared_file(path)
        with system.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
            for headers, block in parsed_records(io.BufferedReader(stream, 1 << 20)):
                kind = headers.get("warc-type")
                http = "application/http" in headers.get("content-type", "")
                head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                fields = header_fields(payload if kind == "metadata" else head)
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if kind == "revisit":
                    size = int(fields.get("content-length", 0))
                    digest = base64.b32decode(headers["warc-payload-digest"].partition(":")[2]).hex()
                yield (kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                       headers.get("warc-target-uri"), headers.get("warc-date"), head.decode("utf-8", "replace"), fields,
                       payload if with_payloads and http else None, size, digest)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            for path in frame["path"]:
                batch, held = [], 0
                for row in rows(path):
                    batch.append(row)
                    held += 500 + len(row[8] or b"")
                    if held > 8 << 20:
                        yield pd.DataFrame(batch, columns=columns)
                        batch, held = [], 0
                yield pd.DataFrame(batch, columns=columns)

    spread = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(spread).mapInPandas(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: record_id, target_uri and the structs response, request and metadata.
    Requests and metadata name the response they are concurrent to; one that is missing is NULL,
    and of several the one with the least record_id is taken."""
    answer = records.where("warc_type in ('response', 'revisit')")

    def beside(kind: str) -> DataFrame:
        some = records.where(F.col("warc_type") == kind)
        return some.groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min(F.struct(F.col("record_id").alias("id"), "http_header",
                           F.map_entries("fields").alias("fields"))).alias(kind))

    return answer.select("record_id", "target_uri", F.struct(
        "warc_type", "date", "refers_to", "http_header", "payload", "payload_bytes", "payload_digest").alias("response")) \
        .join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")


def page_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives in the shared folder and read the captures back."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), run_folder(spark, "warc"))
    captures = assemble_captures(materialize(read_archives(archives, with_payloads=False), "records"))
    about = F.map_from_entries("metadata.fields")
    return captures.select(about["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                           F.col("response.warc_type").alias("record_type"),
                           about["original-page-id"].cast("long").alias("refers_to"))

"""Writing web pages to WARC archives and reading chosen records back by byte range.

Each task writes one archive of separately compressed records under the given root and
returns an index row for each: file, offset, length, URL and digest. The index is kept
first; readers select from it, sort by place, and fetch neighbouring records with one read.
Of pages with equal payloads the one with the smallest id is a ``response`` and the others
are ``revisit`` records that name it. A task that runs again writes another file, and only
files in the index are read. Roots may be any URI that Arrow's file systems open; the
archives stay until the owner of the storage removes them.

A NULL payload is empty. Repeated rows of one page are each a response if the page is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.graph import checkpointed
from cohortlens.sources.tables import ensure_checkpoint_dir, load

INDEX = "file string, offset long, length long, url string, digest string"
RECORD = "url string, page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    uri = uri.replace("s3a://", "s3://", 1)  # Hadoop's name for the same storage
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> tuple[bytes, str]:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = first is not None and first != page_id
    block = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": "" if page_id is None else page_id,
        "X-Payload-Length": len(payload),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["X-Refers-To-Page-ID"] = first
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0), digest


def write_archives(pages: DataFrame, root: str, id: str = "page_id", url: str = "url", payload: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Archives every row of ``pages`` under ``root``; returns the index."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    keyed = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), body.alias("body"))
    keyed = keyed.withColumn("key", F.when(F.length("body") >= min_revisit_bytes, F.sha1("body")))
    first = checkpointed(keyed.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and key is not null"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = _open(root)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        at = 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for i, u, b, f in zip(batch["id"], batch["url"], batch["body"], batch["first"]):
                    data, digest = _record(None if pd.isna(i) else int(i), u, b, None if pd.isna(f) else int(f))
                    out.write(data)
                    rows.append((name, at, len(data), u, digest))
                    at += len(data)
                yield pd.DataFrame(rows, columns=["file", "offset", "length", "url", "digest"])

    rows = keyed.join(first.select("key", "first"), "key", "left").select("id", "url", "body", "first")
    return checkpointed(rows.mapInPandas(write, INDEX))


def _parse(data: bytes) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda k: int(fields[k]) if fields.get(k) else None
    url, kind = fields["WARC-Target-URI"], fields["WARC-Type"]
    if kind == "revisit":
        return url, number("X-Page-ID"), kind, number("X-Payload-Length"), fields["WARC-Payload-Digest"][5:], number("X-Refers-To-Page-ID"), None
    body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return url, number("X-Page-ID"), kind, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), None, body


def read_records(index: DataFrame, root: str, max_read: int = 8 << 20) -> DataFrame:
    """The records that the rows of ``index`` name, by reads of up to ``max_read`` bytes, or of
    one record where that is longer."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = _open(root)
        for batch in batches:
            ends = batch["offset"] + batch["length"]
            joined = (batch["file"] == batch["file"].shift()) & (batch["offset"] == ends.shift())
            part = (ends.groupby((~joined).cumsum()).transform("max") - ends) // max_read
            for (name, *_), rows in batch.groupby([batch["file"], (~joined).cumsum(), part], sort=False):
                begin = int(rows["offset"].iloc[0])
                with system.open_input_file(f"{folder}/{name}") as f:
                    data = f.read_at(int((rows["offset"] + rows["length"]).iloc[-1]) - begin, begin)
                found = [_parse(data[o - begin : o - begin + n]) for o, n in zip(rows["offset"], rows["length"])]
                out = pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    # The rows are small and what they point to is not, so tasks are sized by that.
    total = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = max(total // (8 * max_read), min(total >> 20, cores), 1)
    return index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, then reads every record back: its payload's size and digest, and
    the page it revisits."""
    root = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    index = write_archives(load(spark, tables_dir, "pages"), root)
    return read_records(index, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

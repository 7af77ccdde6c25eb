"""Web archives (WARC) of pages: a deterministic sharded writer, and a reader.

Pages are sorted by range of their id, and each partition writes its records, one
gzip member each, to files that roll over by compressed size. A file is written
under a temporary name and then renamed; the manifest, written last, lists the
files that count. A repeated task writes the same bytes to the same names.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A file is closed when it has at least so many compressed bytes.
ROLL = 32_000_000
#: Payloads smaller than this are always stored in full.
REVISITED = 100
#: The records carry this date, as the pages have none: equal input gives equal archives.
DATE = "2000-01-01T00:00:00Z"
_MANIFEST = "file string, first_record long, records long, bytes long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _record(page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join(url.split()) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page (page_id, url, html) below ``folder``, which all executors reach; returns the manifest.

    The payload is the html in UTF-8; NULL counts as empty, as does a NULL url. Of
    pages with equal payloads of at least REVISITED bytes, the one with the
    smallest id is stored and the others refer to it. Rows that repeat an id get
    a record each; a NULL id is never referred to. An empty table gives an empty manifest.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    equal = rows.where(F.octet_length("html") >= REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    later = (
        rows.where(F.octet_length("html") >= REVISITED)
        .select("page_id", "digest")
        .join(equal.where("n > 1"), "digest")
        .where("page_id > first")
        .select("page_id", "digest", F.col("first").alias("refers_to"))
        .distinct()
    )
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # What a page refers to is sorted in just before the page: joining it would shuffle all payloads once more.
    both = rows.unionByName(later, allowMissingColumns=True)
    ordered = both.repartitionByRange(partitions, "page_id").sortWithinPartitions("page_id", F.col("refers_to").desc_nulls_last(), "url", "digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _place(folder)
        part, roll, first, done = TaskContext.get().partitionId(), 0, 0, []
        stream, name, size, count = None, "", 0, 0
        known: dict[tuple[int, str], int] = {}

        def close() -> None:
            stream.close()
            final = f"part-{part:05d}-{roll:05d}.warc.gz"
            system.move(name, posixpath.join(path, final))
            done.append({"file": final, "first_record": first, "records": count, "bytes": size})

        for batch in batches:
            for row in batch.to_pylist():
                page = row["page_id"], row["digest"]
                if row["refers_to"] is not None:
                    known = {k: v for k, v in known.items() if k[0] == page[0]} | {page: row["refers_to"]}
                    continue
                if stream is None:
                    name = posixpath.join(path, f".{uuid.uuid4().hex}.tmp")
                    stream, size, count = system.open_output_stream(name, compression=None), 0, 0
                record = _record(row["page_id"], row["url"], row["html"].encode(), row["digest"], known.get(page))
                member = gzip.compress(record, 6, mtime=0)
                stream.write(member)
                size, count = size + len(member), count + 1
                if size >= ROLL:
                    close()
                    stream, roll, first = None, roll + 1, first + count
        if stream is not None:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), *((n, pa.int64()) for n in ("first_record", "records", "bytes"))]))

    system, path = _place(folder)
    system.create_dir(path, recursive=True)
    manifest = posixpath.join(folder, "manifest")
    ordered.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, _MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(stream: gzip.GzipFile) -> Iterator[dict]:
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if head["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}" or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        stored = head["WARC-Type"] == "response"
        yield {
            "page_id": _page(head["WARC-Record-ID"]),
            "url": head["WARC-Target-URI"],
            "record_type": head["WARC-Type"],
            "refers_to": _page(head.get("WARC-Refers-To")),
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else head["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": len(payload) if stored else int(http.rpartition(b"Content-Length: ")[2]),
            "payload": payload if stored else None,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the folder's manifest; the payload of a revisit is NULL."""
    files = spark.read.parquet(posixpath.join(folder, "manifest")).select("file")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _place(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for name in batch["file"].to_pylist():
                with system.open_input_stream(posixpath.join(path, name), compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for record in _parse(stream):
                        held.append(record)
                        size += record["payload_bytes"]
                        if size > 8_000_000 or len(held) == 2_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    return files.repartition(partitions, "file").mapInArrow(read, _RECORDS)

"""WARC archives of web pages, written in shards that are the same on every run.

Pages are dealt into ranges of their ids and sorted. Each range becomes a run of
gzip-compressed WARC files that roll over by compressed size. A payload that
several pages share is stored once; the other pages hold revisit records that
refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.shards import commit, key_bounds, open_folder, shard_column

RANGE_BYTES = 128_000_000  # payload bytes in a range of pages, enough for several files
FILE_BYTES = 16_000_000  # compressed bytes at which a file ends
SHARED_BYTES = 1_000  # smaller payloads are always stored in full
WRITTEN = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STAGED = "temporary string, file string, shard long, records long, bytes long"
RECORD = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, payload binary"
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str) -> int | None:
    digits = name.strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One compressed WARC record: a response, or a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": written,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": sha1(payload),
        "WARC-Block-Digest": sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    return _packed(headers, block)


def _packed(headers: dict[str, str], block: bytes) -> bytes:
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``(page_id, refers_to, digest)`` of pages whose payload a page with a larger id has, too."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    slim = pages.where(F.octet_length("html") >= SHARED_BYTES).select("page_id", F.sha1(payload).alias("digest"))
    last = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return slim.join(last.drop("n"), "digest").where("page_id < refers_to").select("page_id", "refers_to", "digest").distinct()


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    written: str = WRITTEN,
    range_bytes: int = RANGE_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record under ``folder``; return the manifest.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads
    of at least ``SHARED_BYTES`` bytes the page with the largest id is stored,
    the others revisit it; rows that repeat that id are all stored. The same
    rows give the same files. One task writes a range of about ``range_bytes`` of
    payload; a file ends with the record that takes it to ``file_bytes`` compressed.
    An empty table gives an empty manifest.
    """
    pages = pages.select("page_id", "url", "html")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = max(1, -(-total // range_bytes))
    store, root = open_folder(folder)
    store.create_dir(root)
    # A page's reference travels with it and sorts just before it, so pages are moved only once.
    references = shared_payloads(pages).select(
        "page_id", F.lit(0).alias("kind"), F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to"
    )
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("long").alias("refers_to"))
    rows = rows.union(references).withColumn("shard", shard_column("page_id", key_bounds(pages, "page_id", shards)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        known: dict[tuple[int, str], int] = {}
        out, files = None, []

        def opened(shard: int):
            files.append([f"{uuid.uuid4().hex}.tmp", f"pages-{shard:06d}-{len(files):04d}.warc.gz", shard, 0, 0])
            out = store.open_output_stream(f"{root}/{files[-1][0]}")
            about = b"software: roadlake\r\nformat: WARC File Format 1.1\r\n"
            headers = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{files[-1][1]}>", "WARC-Date": written}
            headers |= {"Content-Type": "application/warc-fields", "Content-Length": str(len(about))}
            out.write(_packed(headers, about))
            return out

        for batch in batches:
            for page_id, kind, url, html, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    known = {k: v for k, v in known.items() if k[0] == page_id} | {(page_id, url): refers_to}
                    continue
                payload = (html or "").encode()
                target = known.get((page_id, hashlib.sha1(payload).hexdigest())) if known else None
                if out is None:
                    out = opened(shard)
                data = record(page_id, url, payload, target, written)
                out.write(data)
                files[-1][3] += 1
                files[-1][4] += len(data)
                if files[-1][4] >= file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.record_batch(
            [pa.array(x, t) for x, t in zip(zip(*files, strict=True), [pa.string()] * 2 + [pa.int64()] * 3, strict=True)]
            if files
            else [pa.nulls(0, t) for t in [pa.string()] * 2 + [pa.int64()] * 3],
            names=["temporary", "file", "shard", "records", "bytes"],
        )

    ranges = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("page_id", "kind", "url", "html")
    return commit(spark, ranges.mapInArrow(write, STAGED), folder)


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open WARC file."""
    with gzip.GzipFile(fileobj=source) as stream:
        while version := stream.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"no WARC record: {version[:40]!r}")
            headers = {}
            while (line := stream.readline()) != b"\r\n":
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = stream.read(int(headers["Content-Length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{headers['WARC-Record-ID']} is cut short")
            yield headers, block


def read_archives(manifest: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Page records of the archives; revisits have no payload of their own, but its size and digest.

    Stored payloads are checked against their digests.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for file in (f for batch in batches for f in batch["file"].to_pylist()):
            rows = []
            with store.open_input_stream(f"{root}/{file}", compression=None) as source:
                for headers, block in read_records(source):
                    kind = headers["WARC-Type"]
                    if kind == "warcinfo":
                        continue
                    http, _, body = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if kind == "response" and hashlib.sha1(body).digest() != digest:
                        raise ValueError(f"{headers['WARC-Record-ID']} differs from its digest")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    target = _number(headers["WARC-Refers-To"]) if kind == "revisit" else None
                    kept = body if payload and kind == "response" else None
                    page = _number(headers["WARC-Record-ID"])
                    rows.append((page, size, digest.hex(), kind, target, headers["WARC-Target-URI"], kept))
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
            if rows:
                yield batch_of(rows)

    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInArrow(read, RECORD)

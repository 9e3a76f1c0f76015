"""WARC archives of web pages: a deterministic sharded writer, and a reader.

Pages are sorted by id and divided into shards at fixed ids, so the same pages always give the same
files, whatever the partitions.  A shard's file is closed once its compressed size reaches a limit.
Every record is a gzip member of its own.  Of pages with the same payload the one with the smallest
id is a response, the others revisit it.

Tasks write under temporary names.  A file counts once the manifest lists it; only then does it get
its final name.  Files of lost or repeated tasks are in no manifest, and readers open no others.

A null payload is an empty one.  A page without an address has its record's own name for one.
Control characters and other than ASCII characters of addresses are percent-encoded.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextide.llm.text_arrays import bound_batches

MIN_REVISIT_BYTES = 100
FILE_BYTES = 64 << 20
#: Payload bytes of a shard, about, and the most shards there are; beyond 6 TB shards grow, to 1 GB at 100 TB.
SHARD_BYTES, MAX_SHARDS = 64 << 20, 100_000
#: Borders that are searched together, and the most tasks that read archives.
BORDERS_TOGETHER, MAX_READERS = 300, 50_000
#: Page ids that the shards' borders are chosen from, for each shard.
IDS_PER_SHARD = 100

_ZERO = uuid.UUID("6f2a4c1e-8d37-4b59-0000-000000000000").int
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "name string, temporary string, records long, bytes long, sha256 string"
_URL_SAFE = "".join(map(chr, range(33, 127)))


def _name(page_id: int) -> str:
    return f"<{uuid.UUID(int=_ZERO | page_id & (1 << 64) - 1).urn}>"


def _page(name: str) -> int:
    number = uuid.UUID(name.strip("<>")).int & (1 << 64) - 1
    return number - (1 << 64 if number >> 63 else 0)


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_name(page_id)[1:-1] if url is None else quote(url, safe=_URL_SAFE)}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {_REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Archive:
    """One file that is being written."""

    def __init__(self, folder: str, shard: int, part: int):
        self.name = f"pages-{shard:05d}-{part:05d}.warc.gz"
        self.temporary = f"temporary-{uuid.uuid4().hex}-{self.name}"
        files, path = pafs.FileSystem.from_uri(folder)
        self._out, self._hash, self.bytes, self.records = files.open_output_stream(f"{path}/{self.temporary}", compression=None), hashlib.sha256(), 0, 0

    def write(self, record: bytes) -> None:
        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self._out.write(member)
        self._hash.update(member)
        self.bytes, self.records = self.bytes + len(member), self.records + 1

    def close(self) -> pa.RecordBatch:
        self._out.close()
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in (self.name, self.temporary, self.records, self.bytes, self._hash.hexdigest())], names=["name", "temporary", "records", "bytes", "sha256"])


def _borders(pages: DataFrame, count: int, size: int) -> np.ndarray:
    """Ids at which new shards begin: even steps through a sample drawn by a hash of the ids."""
    shards = min(-(-size // SHARD_BYTES), MAX_SHARDS)
    if shards < 2:
        return np.zeros(0, np.int64)
    share = max(1, count // (shards * IDS_PER_SHARD))
    ids = np.sort(pages.where(F.pmod(F.xxhash64("page_id"), F.lit(share)) == 0).select("page_id").toArrow()["page_id"].to_numpy())
    return np.unique(ids[len(ids) * np.arange(1, shards) // shards]) if len(ids) else ids


def _shard(borders: np.ndarray) -> Column:
    """How many borders a page's id has reached: first in steps of many borders, then one by one."""
    if not len(borders):
        return F.lit(0)

    def listed(numbers: np.ndarray) -> Column:  # one constant, however many numbers there are
        return F.split(F.lit(",".join(map(str, numbers.tolist()))), ",").cast("array<long>")

    def reached(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda x: x <= F.col("page_id")))

    passed = F.greatest(reached(listed(borders[::BORDERS_TOGETHER])) - 1, F.lit(0)) * BORDERS_TOGETHER
    return passed + reached(F.slice(listed(borders), passed + 1, F.lit(BORDERS_TOGETHER)))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) to a new folder that all executors see; returns the manifest."""
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.octet_length("html").alias("bytes"), F.sha2("html", 256).alias("digest"))
    digests.write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    count, size = digests.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    first = digests.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()

    # A revisiting page's mark sorts right before the page, so the pages need no join and move once.
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to"))
    rows = rows.withColumn("shard", _shard(_borders(digests, count, size)))
    rows = rows.repartitionByRange("shard").sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, shard, part, mark = None, None, 0, (None, None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["html"] is None:
                    mark = (row["page_id"], row["refers_to"])
                    continue
                if archive and (row["shard"] != shard or archive.bytes >= file_bytes):
                    yield archive.close()
                    archive, part = None, part + 1
                if row["shard"] != shard:
                    shard, part = row["shard"], 0
                archive = archive or _Archive(folder, shard, part)
                payload = row["html"].encode()
                archive.write(_record(row["page_id"], row["url"], payload, hashlib.sha256(payload).hexdigest(), mark[1] if mark[0] == row["page_id"] else None, date))
        if archive:
            yield archive.close()

    bound_batches(rows).mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    manifest = spark.read.parquet(f"{folder}/manifest")

    def commit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = pafs.FileSystem.from_uri(folder)
        for frame in frames:
            for row in frame.itertuples():
                if files.get_file_info(f"{path}/{row.temporary}").type != pafs.FileType.NotFound:  # else an earlier attempt did it
                    files.move(f"{path}/{row.temporary}", f"{path}/{row.name}")
            yield frame[["name"]]

    manifest.mapInPandas(commit, "name string").write.parquet(f"{folder}/committed")
    return manifest


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:80]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        body = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut off")
        yield head, body


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that the folder's manifest lists, checking every payload against its digest."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = pafs.FileSystem.from_uri(folder)
        for frame in frames:
            for name in frame["name"]:
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, body in _records(stream):
                        http, _, payload = body.partition(b"\r\n\r\n")
                        digest, kind = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"]
                        length = int(http.decode().lower().partition("content-length:")[2].split()[0])
                        if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
                            raise ValueError(f"the payload of {head['warc-record-id']} is damaged")
                        url = head["warc-target-uri"]
                        row = (_page(head["warc-record-id"]), None if url == head["warc-record-id"][1:-1] else url, length, digest, kind, _page(head["warc-refers-to"]) if "warc-refers-to" in head else None)
                        rows.append((*row, payload if kind == "response" else None) if with_payload else row)
                        size += len(body)
                        if size > 8 << 20 or len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    manifest = spark.read.parquet(f"{folder}/manifest").select("name")
    return manifest.repartition(max(1, min(manifest.count(), MAX_READERS))).mapInPandas(read, schema)

"""WARC archives of web pages, written in parallel and the same in every run.

Pages are sorted by id and cut into shards wherever the running sum of their sizes
reaches the next multiple of a shard's size, so the cuts depend on the pages alone
and shards are equally large however the ids are spread.  One task writes a shard
as one or more ``.warc.gz`` files and starts the next file once the current one
reaches its compressed size.
HTTP and WARC headers, lengths and digests are made anew from the page.  A file
is written under a temporary name and renamed when complete; the manifest, a
table with one row per file, is written last and names the files that count.  A
task that runs again replaces its own files with the same content.

Pages with equal bodies of at least ``revisit_bytes`` are stored once: the one
with the largest id is a ``response`` record, the others are ``revisit`` records
that refer to it.

Defined results: a null body is empty; a null id reads back as null; a null
address becomes the record's own name; rows with the same id each get a record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.stored import stored
from riskflow.session import run_folder

MANIFEST = "file string, records bigint, bytes bigint, sha1 string"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
_NAME = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = 512  # bytes of a record besides its body, about
# From this many shards on, they grow with the crawl: the cuts are part of the plan.
MAX_SHARDS = 1 << 14


def _record(kind: str, name: str, headers: dict[str, str], block: bytes, date: str) -> bytes:
    """One WARC record as its own gzip member."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date, **headers, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id: int | None, url: str | None, body: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    name = f"{_NAME}{'' if page_id is None else page_id}"
    headers = {
        "WARC-Target-URI": (url or name).replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", name, headers, http + body, date)
    headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_NAME}{refers_to}>"}
    return _record("revisit", name, headers, http, date)


class _Archive:
    """A file that appears under its name only when it is complete."""

    def __init__(self, folder: str, name: str, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.part = name, f"{self.folder}/.{name}-{uuid.uuid4().hex}"
        self.store.create_dir(self.folder, recursive=True)
        self.out, self.sha1, self.records, self.bytes = self.store.open_output_stream(self.part, compression=None), hashlib.sha1(), 0, 0
        self.add(_record("warcinfo", f"urn:file:{name}", {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n", date))

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.sha1.update(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)

    def commit(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.part, f"{self.folder}/{self.name}")
        return self.name, self.records, self.bytes, self.sha1.hexdigest()


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """The smallest id of each shard but the first."""
    total = sizes.agg(F.sum(F.col("bytes") + HEADERS)).first()[0] or 0
    size = max(shard_bytes, -(-total // MAX_SHARDS))
    known = sizes.where("page_id is not null").groupBy("page_id").agg(F.sum(F.col("bytes") + HEADERS).alias("held"))
    ordered = stored(known.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "page-sizes")
    parts = ordered.groupBy("part").agg(F.sum("held").alias("in_part"))
    # One row for each task: a window over all of them is cheap.
    before = F.sum("in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.sum("held").over(Window.partitionBy("part").orderBy("page_id")) - F.col("held")
    shard = F.floor((F.col("before") + own) / size).alias("shard")
    starts = ordered.join(F.broadcast(parts), "part").select("page_id", shard).groupBy("shard").agg(F.min("page_id").alias("start"))
    return sorted(r.start for r in starts.collect())[1:]


def _shard_of(page_id: Column, starts: list[int]) -> Column:
    """The number of ``starts`` up to an id, by binary search; 0 for a null id."""
    cuts = F.expr(f"array({','.join(f'bigint({s})' for s in starts)})") if starts else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))] or [F.lit(0)])
    reaches = lambda place: (place <= len(starts)) & (F.get(cuts, place - 1) <= page_id)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(reaches(at + step), at + step).otherwise(at))


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    revisit_bytes: int = 1000,
    shard_bytes: int = 16 << 20,
    file_bytes: int = 1 << 30,
    date: str = "1970-01-01T00:00:00Z",
) -> tuple[str, DataFrame]:
    """Write ``pages`` (``page_id``, ``url``, ``html``); return the folder and its manifest.

    ``folder`` must be new and reachable by all executors; by default it lies
    under the shared checkpoint folder.  ``date`` is the crawl time to record.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", body.alias("body"))
    rows = rows.select("*", F.length("body").cast("bigint").alias("bytes"), F.sha1("body").alias("sha1"))
    sizes = stored(rows.select("page_id", "bytes", "sha1"), "page-digests")
    large = sizes.where(F.col("bytes") >= revisit_bytes)
    latest = large.groupBy("sha1", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(latest, ["sha1", "bytes"]).where("page_id < refers_to").select("page_id", "bytes", "sha1", "refers_to")
    starts = _shard_starts(sizes, shard_bytes)
    # A revisit's note sorts before its page, which then needs no join.
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("body"), "bytes", "sha1", "refers_to")
    mixed = rows.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(notes)
    mixed = mixed.withColumn("shard", _shard_of(F.col("page_id"), starts))
    mixed = mixed.repartitionById(len(starts) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "sha1", F.col("refers_to").isNull(), "url")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, at, number, note, done = None, None, 0, (None, None, None), []
        for batch in batches:
            for shard, page_id, url, body, sha1, refers_to in zip(*(batch.column(c).to_pylist() for c in ("shard", "page_id", "url", "body", "sha1", "refers_to"))):
                if refers_to is not None:
                    note = (page_id, sha1, refers_to)
                    continue
                if archive and (shard != at or archive.bytes >= file_bytes):
                    done.append(archive.commit())
                    archive = None
                if archive is None:
                    at, number = shard, number + 1 if shard == at else 0
                    archive = _Archive(folder, f"pages-{shard:06d}-{number:04d}.warc.gz", date)
                archive.add(_page_record(page_id, url, body, sha1, note[2] if note[:2] == (page_id, sha1) else None, date))
        if archive:
            done.append(archive.commit())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["file", "records", "bytes", "sha1"])

    return folder, stored(mixed.select("shard", "page_id", "url", "body", "sha1", "refers_to").mapInArrow(write, MANIFEST), "warc-manifest")


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """Contents of the gzip members of a file, read piece by piece."""
    piece = source.read(1 << 20)
    while piece:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not piece:
                raise EOFError("the archive ends inside a record")
            parts.append(unpack.decompress(piece))
            piece = unpack.unused_data or (b"" if unpack.eof else source.read(1 << 20))
        yield b"".join(parts)
        piece = piece or source.read(1 << 20)


def read_archives(folder: str, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The page records of the manifest's files; see :data:`RECORDS`.

    Bodies are checked against their digests.  A revisit has the length and
    digest of the body that it refers to, and a null ``payload``.  Without
    ``payloads`` that column is null throughout.
    """
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                for record in _members(source):
                    rows.append(_read_record(record, payloads))
                    held += len(record) if payloads else 100
                    if held > 8 << 20:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*filter(None, rows)), types)], names)
                        rows, held = [], 0
            if any(rows):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*filter(None, rows)), types)], names)

    return files.mapInArrow(read, RECORDS)


def _read_record(record: bytes, payload: bool) -> tuple | None:
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind = headers["WARC-Type"]
    if kind not in ("response", "revisit"):
        return None
    http, _, body = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[len(_NAME) + 1 : -1]) if len(name) > len(_NAME) + 2 else None
    sha1 = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
    if kind == "response" and hashlib.sha1(body).hexdigest() != sha1:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kept = body if payload and kind == "response" else None
    refers_to = number(headers["WARC-Refers-To"]) if kind == "revisit" else None
    return number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, sha1, kind, refers_to, kept

"""WARC archives as seekable Zstandard bundles.

A bundle is a complete ``.warc.zst`` file: records grouped into independent frames, then a seek
table in a skippable frame, as in the Zstandard seekable format. Beside the bundle a row keeps, for
every record, the frame that holds it and its offset there, so one record is read by unpacking one
frame. Payloads that occur more than once are stored once; the other records refer to that one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.llm.batches import small_batches
from welltide.sources.store import materialize

# Magic numbers of the Zstandard seekable format: skippable frame and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
BUNDLE_SCHEMA = ("record_ids array<bigint>, frames array<int>, offsets array<int>, "
                 "bundle binary")
RECORD_SCHEMA = ("record_id bigint, url string, record_type string, refers_to bigint, "
                 "payload_digest string, payload_bytes bigint, payload binary")
ID = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names another record."""
    name = lambda i: f"{ID}{'' if i is None else i}"
    uri = UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else name(record_id)
    body = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{name(record_id)}>"), ("WARC-Date", date), ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", "sha1:" + base32_sha1(payload))]
    if refers_to is None:
        body += payload
    else:
        head += [("WARC-Refers-To", f"<{name(refers_to)}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, as a row of ``RECORD_SCHEMA``, and where the next one
    starts. A response's digest and length are taken from its payload, a revisit's from its
    headers."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
    number = lambda key: int(v) if (v := head.get(key, "").strip("<>").removeprefix(ID)) else None
    body = data[end + 4:end + 4 + int(head["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    row = {"record_id": number("WARC-Record-ID"), "url": head["WARC-Target-URI"],
           "record_type": head["WARC-Type"], "refers_to": number("WARC-Refers-To"),
           "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
           "payload_bytes": int(http.rpartition(b": ")[2]), "payload": None}
    if row["record_type"] == "response":
        row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": base32_sha1(payload)}
    return row, end + 4 + len(body) + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer for frames of the given packed and unpacked sizes."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    return (struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
            + struct.pack("<IBI", len(frames), 0, SEEKABLE))


def frame_bounds(bundle: bytes) -> list[tuple[int, int, int]]:
    """Start, packed size and unpacked size of every frame, from the footer."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    at, out = 0, []
    for packed, size in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]):
        out.append((at, packed, size))
        at += packed
    return out


def read_frame(bundle: bytes, bounds: tuple[int, int, int]) -> bytes:
    at, packed, size = bounds
    return zstandard.ZstdDecompressor().decompress(bundle[at:at + packed], max_output_size=size)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", date: str = "1970-01-01T00:00:00Z",
                   frame_bytes: int = 256 << 10, bundle_bytes: int = 16 << 20) -> None:
    """Write one record per row of ``pages`` to bundles in a table at ``path``.

    Of rows with equal payloads, the one with the largest key is stored in full and the others
    refer to it; exact repeats of that row are stored in full as well. A null payload counts as
    empty, a null key is never referred to. A frame closes at ``frame_bytes`` and a bundle at
    ``bundle_bytes``; a larger record has a frame of its own.
    """
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = materialize(rows.groupBy("digest").agg(F.max("id").alias("full_id"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"), "repeated-payloads")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=3)
        index, frames, packed, open_, size = [], [], [], [], 0

        def close_frame() -> None:
            nonlocal size
            data = b"".join(open_)
            packed.append(zstd.compress(data))
            frames.append((len(packed[-1]), len(data)))
            open_.clear()
            size = 0

        def close_bundle() -> pa.RecordBatch:
            ids, at, offsets = zip(*index)
            bundle = b"".join(packed) + seek_table(frames)
            for x in (index, frames, packed):
                x.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([at], pa.list_(pa.int32())),
                 pa.array([offsets], pa.list_(pa.int32())), pa.array([bundle], pa.binary())],
                ["record_ids", "frames", "offsets", "bundle"])

        for batch in small_batches(batches):
            for i, u, data, full in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "full_id"))):
                record = format_record(i, u, data, None if full == i else full, date)
                if size and size + len(record) > frame_bytes:
                    close_frame()
                    if sum(f[0] for f in frames) >= bundle_bytes:
                        yield close_bundle()
                index.append((i, len(frames), size))
                open_.append(record)
                size += len(record)
        if open_:
            close_frame()
            yield close_bundle()

    (rows.join(repeated, "digest", "left").select("id", "url", "payload", "full_id")
     .mapInArrow(pack, BUNDLE_SCHEMA).write.parquet(path))


def _rows(found: list[dict], with_payload: bool) -> pa.RecordBatch:
    kinds = {"record_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] if k != "payload" or with_payload else None for r in found], t)
         for k, t in kinds.items()], list(kinds))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives at ``path``, parsed from the unpacked frames. ``payload`` is
    null for revisit records, and for all if ``with_payload`` is false."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            bundle = batch.column("bundle")[0].as_py()
            for bounds in frame_bounds(bundle):
                data, at, found = read_frame(bundle, bounds), 0, []
                while at < len(data):
                    row, at = parse_record(data, at)
                    found.append(row)
                yield _rows(found, with_payload)

    return spark.read.schema(BUNDLE_SCHEMA).parquet(path).select("bundle").mapInArrow(unpack, RECORD_SCHEMA)


def find_records(spark: SparkSession, path: str, record_ids: list[int]) -> DataFrame:
    """The records with the given ids. Only frames that hold one are unpacked."""
    wanted = set(record_ids)

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            bounds, found = frame_bounds(row["bundle"]), []
            for i, frame, offset in zip(row["record_ids"], row["frames"], row["offsets"]):
                if i in wanted:
                    found.append(parse_record(read_frame(row["bundle"], bounds[frame]), offset)[0])
            yield _rows(found, True)

    table = spark.read.schema(BUNDLE_SCHEMA).parquet(path)
    ids = F.array(*[F.lit(i).cast("long") for i in wanted]) if wanted else F.array().cast("array<bigint>")
    return table.where(F.arrays_overlap("record_ids", ids)).mapInArrow(seek, RECORD_SCHEMA)

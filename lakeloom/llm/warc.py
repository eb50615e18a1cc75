"""Web archives as seekable Zstandard bundles.

Records are grouped into independently compressed frames. A bundle ends with a
seek table in a skippable frame, as the Zstandard seekable format lays down, so a
reader finds and decompresses one frame without the others, and ordinary tools
read the whole file. An index maps every record to its bundle, its frame and its
place within the frame.

Tasks write their bundles straight to the shared folder under names of their
own. The index lists only bundles of tasks that succeeded, so what a lost task
leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import materialize, scratch_dir

#: Uncompressed bytes after which a frame is closed, and compressed bytes after which a bundle is.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Frames that one task reads.
FRAMES_PER_TASK = 32
#: Payloads below this size are stored in full, even when another record has the same.
REVISIT_MIN_BYTES = 0
#: Zstandard seekable format: magic numbers of the skippable frame and of its footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "record_id string, bundle string, frame long, frame_start long, frame_size long, offset long, length long"
_RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that keeps only the HTTP header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        # A line break would end the header.
        f"WARC-Target-URI: {url.replace(chr(13), '%0D').replace(chr(10), '%0A')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record; the payload is empty for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest != payload_digest(payload):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1],
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
        "payload_digest": digest,
        "payload_bytes": full,
        "payload": payload,
    }


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for frames of the given (compressed, uncompressed) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(tail: bytes) -> list[tuple[int, int]]:
    """The (compressed, uncompressed) frame sizes from a bundle's last bytes, which must hold the whole table."""
    frames, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable Zstandard bundle")
    return list(struct.iter_unpack("<II", tail[-9 - 8 * frames : -9]))


def _write(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    import zstandard

    store, root = pa.fs.FileSystem.from_uri(folder)
    compressor = zstandard.ZstdCompressor(level=3)
    out, name = None, ""
    frames: list[tuple[int, int]] = []
    waiting: list[tuple[str, int, int]] = []
    frame = bytearray()
    written = 0

    def close_frame() -> pa.RecordBatch:
        nonlocal written
        packed = compressor.compress(bytes(frame))
        out.write(packed)
        rows = [(i, name, len(frames), written, len(packed), at, n) for i, at, n in waiting]
        frames.append((len(packed), len(frame)))
        written += len(packed)
        frame.clear()
        waiting.clear()
        return _batch(rows, _INDEX)

    for batch in batches:
        for record_id, url, html, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
            if out is None:
                name, written = f"{uuid.uuid4().hex}.warc.zst", 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            record = warc_record(record_id, url or "", (html or "").encode(), refers_to)
            waiting.append((record_id, len(frame), len(record)))
            frame += record
            if len(frame) >= FRAME_BYTES:
                yield close_frame()
                if written >= BUNDLE_BYTES:
                    out.write(seek_table(frames))
                    out.close()
                    out, frames = None, []
    if out is not None:
        if frame:
            yield close_frame()
        out.write(seek_table(frames))
        out.close()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def write_bundles(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (``record_id``, ``url``, ``html``, ``refers_to``) as WARC bundles below ``folder``.

    ``folder`` is a URI that all executors reach. Returns the index: one row per
    record with its bundle, frame, and place within the uncompressed frame.
    """
    pa.fs.FileSystem.from_uri(folder)[0].create_dir(pa.fs.FileSystem.from_uri(folder)[1], recursive=True)
    rows = records.select("record_id", "url", "html", "refers_to")
    return materialize(rows.mapInArrow(lambda b: _write(b, folder), _INDEX), "warc-index")


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    import zstandard

    store, root = pa.fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            with store.open_input_file(f"{root}/{row['bundle']}") as f:
                data = zstandard.ZstdDecompressor().decompress(f.read_at(row["frame_size"], row["frame_start"]))
            found = [parse_record(data[p["offset"] : p["offset"] + p["length"]]) for p in row["places"]]
            yield _batch([tuple(r.values()) for r in found], _RECORDS)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from their frames; each frame is decompressed once."""
    places = F.collect_list(F.struct("offset", "length")).alias("places")  # bounded: the records of one frame
    frames = index.groupBy("bundle", "frame", "frame_start", "frame_size").agg(places)
    # The index is small, so Spark would read all frames in a few tasks.
    tasks = 1 + index.select("bundle", "frame").distinct().count() // FRAMES_PER_TASK
    frames = frames.select("bundle", "frame_start", "frame_size", "places").repartition(tasks, "bundle", "frame_start")
    return frames.mapInArrow(lambda b: _read(b, folder), _RECORDS)


def mark_revisits(pages: DataFrame, min_bytes: int = REVISIT_MIN_BYTES) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as archive records, equal payloads after the first as revisits.

    Of pages with the same html of at least ``min_bytes``, the one with the
    smallest ``page_id`` is the response. NULL html is an empty payload. Rows that repeat the response's id are responses as well.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.concat(F.sha1("html"), F.octet_length("html")))
    first = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    refers = F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), name("first"))
    return rows.join(first, "digest", "left").select(name("page_id").alias("record_id"), "url", "html", refers.alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC bundles, read them back, and return each record's type, size, digest and reference."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    bundles = scratch_dir(spark, "warc")
    bundles = bundles if "://" in bundles else f"file://{bundles.removeprefix('file:')}"
    records = read_records(write_bundles(mark_revisits(pages), bundles), bundles)
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("bigint")
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )

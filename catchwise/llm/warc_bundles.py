"""Web pages as WARC archives that any record can be read from without reading what comes before it.

A bundle is a Zstandard file in the public seekable format.  Records are gathered into frames of about
FRAME_BYTES, each compressed by itself, and a table of the frames' sizes ends the file in a frame that
other readers skip.  The index tells for each page which bundle and frame hold its record, and where in
the unpacked frame it begins, so one record costs one small read.

Pages with equal payloads are stored once: the smallest id gets a `response` record, the others get
`revisit` records that name it.  A revisit keeps the HTTP header, and with it the payload's length.
Payloads below `least_revisit` bytes are always stored.

A null page is an empty payload, a null URL leaves the header out, and white space in a URL is
percent-encoded.  Rows that repeat an id and its payload get a record each.  Rows without an id are always
stored, under an empty id.  A page longer than a frame has a frame of its own.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import slices
from catchwise.operators.lookup import lookup
from catchwise.sources.files import opened

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Frames that one task reads back.
TASK_FRAMES = 64
#: Magic numbers of the seekable format: the frame to skip, and the end of the table.
SKIPPED, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
RECORD_ID = "<urn:x-page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The last frame of a bundle: packed and unpacked size of every frame before it."""
    entries = b"".join(struct.pack("<II", *s) for s in sizes)
    return struct.pack("<II", SKIPPED, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, SEEKABLE)


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Begin and packed size of each frame, by the table that ends the bundle."""
    size = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read_at(8 * frames, size - 9 - 8 * frames))]
    begin, places = 0, []
    for s in sizes:
        places.append((begin, s))
        begin += s
    return places


class Bundle:
    """A bundle being written, frame by frame."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = opened(self.path)
        self.file = system.open_output_stream(path, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.packed, self.waiting, self.length = 0, [], 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        """The bundle, frame and place in the frame that the record gets."""
        if self.waiting and self.length + len(record) > FRAME_BYTES:
            self.end_frame()
        place = (self.path, len(self.sizes), self.length)
        self.waiting.append(record)
        self.length += len(record)
        return place

    def end_frame(self) -> None:
        if self.waiting:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
            self.file.write(frame)
            self.sizes.append((len(frame), self.length))
            self.packed, self.waiting, self.length = self.packed + len(frame), [], 0

    def close(self) -> None:
        self.end_frame()
        self.file.write(seek_table(self.sizes))
        self.file.close()


def record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None, captured: str) -> bytes:
    """A WARC record; a revisit if the page has an id and `original` is another page."""
    name = lambda p: RECORD_ID.format("" if p is None else p)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = None not in (page, original) and original != page
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page)}", f"WARC-Date: {captured}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {name(original)}", f"WARC-Profile: {PROFILE}"]
    else:
        block += payload
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(frame: bytes, at: int) -> dict:
    """The record that begins at a place of an unpacked frame; its digest must fit its payload."""
    end = frame.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
    block = frame[end + 4:end + 4 + int(head["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda field: int(head[field][12:-1]) if len(head.get(field, "")) > 13 else None
    stored = head["WARC-Type"] == "response"
    if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} does not fit its digest")
    return {"page_id": page("WARC-Record-ID"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if stored else None}


def write_bundles(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                  captured: str = "1970-01-01T00:00:00Z", least_revisit: int = 0) -> DataFrame:
    """Write all pages below a new folder that tasks reach; returns the index (page_id, bundle, frame, at).

    The index is stored beside the bundles once all are complete.  A task that is run again writes bundles
    of its own, and those of the lost run are in no index.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(F.min("page_id").alias("original"))
    system, path = opened(f"{folder}/bundles")
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for part in slices(batches, "payload"):
            places = []
            for row in part.to_pylist():
                if bundle is None:
                    bundle = Bundle(f"{folder}/bundles")
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                places.append(bundle.add(record(row["page_id"], row["url"], row["payload"], digest, row["original"], captured)))
                if bundle.packed >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            columns = [pa.array(c, t) for c, t in zip(zip(*places), (pa.string(), pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), *columns], names=["page_id", "bundle", "frame", "at"])
        if bundle is not None:
            bundle.close()

    index = lookup(rows, first, "digest").mapInArrow(write, "page_id long, bundle string, frame int, at long")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that an index, or any part of one, points to; revisits have a null payload."""
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("at").alias("at"))
    # The index is tiny beside what it points to, so the tasks are set by the number of frames.
    frames = frames.repartitionByRange(-(-index.select("bundle", "frame").distinct().count() // TASK_FRAMES) or 1, "bundle", "frame")
    kind = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in RECORD.split(", "))]
                     + ([("payload", pa.binary())] if payloads else []))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, places = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name = row["bundle"]
                    system, path = opened(name)
                    file = system.open_input_file(path)
                    places = frame_places(file)
                begin, size = places[row["frame"]]
                frame = zstandard.ZstdDecompressor().decompress(file.read_at(size, begin))
                yield pa.RecordBatch.from_pylist([parsed(frame, at) for at in row["at"]], schema=kind)

    return frames.mapInArrow(read, RECORD + (", payload binary" if payloads else ""))

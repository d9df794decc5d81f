"""WARC archives in Zstandard: one frame for each record, the dictionary in front.

An archive starts with a skippable frame that holds the dictionary its records
are compressed with.  Pages with equal payloads are stored once; the others
become revisit records that refer to it.  Archives are read as streams, one
record in memory at a time, and every header and length is checked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
CHUNK = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "archive string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
ARCHIVES = "archive string, records long, bytes long"


def _record(page_id, url, payload: bytes, refers_to, revisit: bool, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small samples: the archive goes without
        return None


def write_archives(
    pages: DataFrame, folder: str, date: str, least_bytes: int = 0, samples: int = 200, dictionary_bytes: int = 16_384
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at
    least ``least_bytes`` the one with the largest page_id is the response and
    the others revisit it; rows that repeat that page_id are responses too.
    Each task writes one archive and trains its dictionary on its first
    ``samples`` records.  Returns (archive, records, bytes), one row for each
    archive, when read; archives of failed attempts are not listed.
    ``folder`` can be any URI that pyarrow's file systems open.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    groups = rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    rows = rows.join(groups.where("copies > 1"), "digest", "left")
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")) & (F.length("payload") >= least_bytes)
    rows = rows.select("page_id", "url", "payload", "original", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, out, compressor, n = [], None, None, 0
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.zst"

        def begin():
            nonlocal out, compressor
            store.create_dir(root, recursive=True)
            out = store.open_output_stream(path)
            own = _dictionary([w[: 4 * dictionary_bytes] for w in waiting], dictionary_bytes)
            if own is not None:
                data = own.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=own, write_checksum=True)
            for w in waiting:
                out.write(compressor.compress(w))
            waiting.clear()

        for batch in batches:
            for page_id, url, payload, original, again in zip(*(c.to_pylist() for c in batch.columns)):
                record = _record(page_id, url, payload, original, again, date)
                n += 1
                if compressor is not None:
                    out.write(compressor.compress(record))
                    continue
                waiting.append(record)
                if len(waiting) == samples:
                    begin()
        if waiting:
            begin()
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{path.rsplit('/', 1)[1]}", "records": n, "bytes": size}],
                                             pa.schema([("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return rows.mapInArrow(write, ARCHIVES)


def _frames(stream) -> Iterator[bytes]:
    """The content of each frame, decoded with the archive's own dictionary."""
    data = stream.read(8)
    own = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        held = stream.read(size)
        if len(held) != size:
            raise ValueError("the archive ends within its dictionary")
        if held[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may be compressed itself
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        own, data = zstandard.ZstdCompressionDict(held), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=own)
    while data or (data := stream.read(CHUNK)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = stream.read(CHUNK)
            if not data:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = [line.decode("utf-8").split(":", 1) for line in lines]
    if any(len(p) != 2 for p in pairs):
        raise ValueError("a header line has no colon")
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one response or revisit record; raises ValueError if a header, length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not gap or not re.fullmatch(rb"WARC/1\.[01]", lines[0]):
        raise ValueError("not a WARC record")
    fields = _headers(lines[1:])
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"the record has no {name}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the block's length differs from its header")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("the payload differs from its length or digest")
    number = lambda x: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", x or "")) else None
    return {"page_id": number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": number(fields.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True, batch_bytes: int = 8 << 20) -> DataFrame:
    """The records of the archives named in column archive, as :data:`RECORDS`.

    A revisit has its full payload's length and digest but no payload.
    Without ``payloads`` the column is null throughout.  A damaged archive
    fails the job.
    """
    schema = pa.schema([("archive", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for b in batches for a in b.column(0).to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            rows, held = [], 0
            with store.open_input_stream(path) as stream:
                for record in _frames(stream):
                    row = parse_record(record) | {"archive": archive}
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row["payload"] or b"") + 200
                    if held > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").mapInArrow(read, RECORDS)

"""Pages survive the way into an archive and back; damage is noticed."""

import base64
import hashlib
import io

import pytest

from sylvan.llm.warc import _frames, _record, parse_record, read_archives, write_archives
from sylvan.session import run_dir
from tests.llm.rows import prose

PAGES = "page_id long, url string, html string, payload int"


def archive(spark, rows, **options):
    folder = run_dir(spark, "test_warc")
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    write_archives(pages, f"{folder}/archives", "2024-01-01T00:00:00Z", **options).write.parquet(f"{folder}/listing")
    return spark.read.parquet(f"{folder}/listing")


def test_round_trip(spark):
    rows = [(i, f"http://a.b/{i}?q=é x", f"<p>{prose(i, 60)}</p>", 0) for i in range(300)]
    rows += [(1000 + i, None, "<p>the same é</p>", 0) for i in range(40)] + [(2000, "u\r\nX: 1", None, 0), (2001, "u", "", 0), (2002, "u", prose(1, 200_000), 0)]
    rows += [(1039, None, "<p>the same é</p>", 0), (None, "u", "<p>alone</p>", 0)]
    got = read_archives(archive(spark, rows)).collect()
    largest = {}
    for i, _, h, _ in rows:
        largest[h or ""] = max(largest.get(h or "", i), i) if i is not None else i
    want = []
    for i, _, h, _ in rows:
        data, first = (h or "").encode(), largest[h or ""]
        again = first != i
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None, None if again else data))
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert sorted((tuple(r[f] for f in fields) for r in got), key=str) == sorted(want, key=str)


def test_small_payloads_are_not_shared(spark):
    got = read_archives(archive(spark, [(1, "u", "ab", 0), (2, "u", "ab", 0)], least_bytes=3)).collect()
    assert {r["record_type"] for r in got} == {"response"}


def test_no_pages(spark):
    assert read_archives(archive(spark, [])).count() == 0


def test_damage_is_noticed():
    whole = _record(1, "u", b"payload", None, False, "2024-01-01T00:00:00Z")
    assert parse_record(whole)["payload"] == b"payload"
    for bad in (whole.replace(b"WARC/1.1", b"WARC/9"), whole.replace(b"payload\r\n", b"payloads\r\n"), whole.replace(b"payload\r\n", b"paYload\r\n"),
                whole.replace(b"WARC-Date", b"WARC-Day"), whole[:-2]):
        with pytest.raises(ValueError):
            parse_record(bad)
    import zstandard

    frame = zstandard.ZstdCompressor().compress(whole)
    assert list(_frames(io.BytesIO(frame * 3))) == [whole] * 3
    with pytest.raises(ValueError):
        list(_frames(io.BytesIO(frame + frame[:-5])))

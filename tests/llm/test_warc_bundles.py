"""What is written to WARC bundles comes back unchanged, each record by itself too."""

import base64
import hashlib
import tempfile

import zstandard

from catchwise.llm import warc_bundles as W
from catchwise.sources.files import opened

SCHEMA = "page_id long, url string, html string, digest string, original long"

#: Made-up pages: nulls, copies, an empty page, a repeated row, a long page and text that looks like a header.
PAGES = [(5, "http://a.test/x y", "<p>one</p>"), (3, None, "<p>one</p>"), (9, "http://b.test/é", "<p>one</p>"), (1, "http://c.test", None), (2, "", ""),
         (7, "http://d.test", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (8, "http://e.test", "long é " * 300_000), (8, "http://e.test", "long é " * 300_000),
         (None, "http://f.test", "<p>one</p>")]


def _write(spark, pages, **options):
    folder = tempfile.mkdtemp(prefix="warc-", dir="/tmp")
    table = spark.createDataFrame([(*p, "d", 0) for p in pages], SCHEMA)
    return W.write_bundles(table, f"{folder}/archive", **options)


def test_round_trip(spark, documents):
    got = {(r.page_id, r.url): r for r in W.read_records(_write(spark, PAGES)).collect()}
    assert len(got) == len(PAGES) - 1
    first = {"<p>one</p>": 3, "": 1}
    for page, url, html in PAGES:
        row = got[(page, url and url.replace(" ", "%20"))]
        payload = (html or "").encode()
        original = first.get(html or "", page)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored = page is None or page == original
        assert (row.record_type, row.refers_to) == (("response", None) if stored else ("revisit", original))
        assert row.payload == (payload if stored else None)


def test_single_records_and_small_payloads(spark, documents):
    index = _write(spark, PAGES, least_revisit=5)
    rows = {r.page_id: r for r in W.read_records(index.where("page_id in (2, 9)")).collect()}
    assert (rows[2].record_type, rows[9].refers_to, len(rows)) == ("response", 3, 2)


def test_bundle_is_plain_zstandard(spark, documents):
    index = _write(spark, PAGES[:1])
    system, path = opened(index.first().bundle)
    with system.open_input_file(path) as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: response") and whole.endswith(b"<p>one</p>\r\n\r\n")


def test_empty_table(spark, documents):
    assert W.read_records(_write(spark, [])).count() == 0

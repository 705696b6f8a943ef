"""Web archives: what was written can be read back, all or in part."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import defaultdict

from litlake.llm import warc

SCHEMA = "page_id long, url string, html string, id string, original int"


def pages() -> list[tuple]:
    """Made-up pages: copies, missing values, odd addresses and a long text."""
    rows = [(i, f"https://example.org/{i % 7}", f"<p>page {i % 11 if i % 3 else i} é\r\n\r\n</p>" + "x" * (i % 5)) for i in range(90)]
    rows += [(100, None, None), (101, "a b\r\nX: y", ""), (102, "", "\r\n\r\n"), (None, "n", "<p>no id</p>"), (None, "n", rows[5][2])]
    rows += [(103, "long", "déjà " * 100_000), rows[4], (89, "again", rows[89][2])]
    return [(*r, "clash", 1) for r in rows]


def test_archives_are_read_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    monkeypatch.setattr(warc, "GAP", 300)
    given = spark.createDataFrame(pages(), SCHEMA).repartition(3)
    for least in (0, 20):
        folder = f"file://{scratch}/{least}"
        index = warc.write_archives(given, folder, least)
        assert index.count() == len(pages())
        largest = defaultdict(lambda: -1)
        for id, _, html, *_ in pages():
            largest[html or ""] = max(largest[html or ""], -1 if id is None else id)
        expected = []
        for id, _, html, *_ in pages():
            raw = (html or "").encode()
            last = largest[html or ""]
            original = last if last not in (-1, id) and len(raw) >= least else None
            kind = "response" if original is None else "revisit"
            digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
            expected.append((id, kind, original, len(raw), digest, None if original else raw.decode()))
        found = warc.read_records(index, folder).select("id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    chosen = warc.read_records(index.where("id % 10 = 3"), folder).collect()
    assert sorted(r.id for r in chosen) == [3, 13, 23, 33, 43, 53, 63, 73, 83, 103]
    # Each record can also be taken out with the index alone.
    place = index.where("id = 101").first()
    with open(f"{scratch}/20/{place.archive}", "rb") as archive:
        raw = gzip.decompress(archive.read()[place.offset : place.offset + place.length])
    assert raw.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: a%20b%0D%0AX:%20y\r\n" in raw


def test_no_pages(spark, scratch):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert index.count() == warc.read_records(index, f"{scratch}/none").count() == 0

"""WARC archives: exact round trip of payloads, and revisits of equal payloads."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from marquee.llm import warc

PAGES = "page_id bigint, url string, html string"


def made_up_pages():
    """Pages invented for this test, with repeated, empty, null and very long payloads."""
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("ab <é>日\r\n") for _ in range(n))
    shared = [text(1200), text(999 // 3), text(5000)]
    pages = [(i, f"https://a.example/{i}", rng.choice(shared) if i % 3 else text(i * 7)) for i in range(90)]
    return pages + [(90, None, None), (91, "", ""), (92, "http://x/\r\nWARC-Type: y z", text(40_000)), (None, "u", shared[0])]


def test_round_trip_in_chunks(spark, scratch_dir):
    pages = made_up_pages()
    df = spark.createDataFrame(pages, PAGES).repartition(4)
    manifest = warc.write_archives(warc.page_chunks(df, 700), scratch_dir)
    rows = warc.read_archives(manifest, 512).collect()
    largest = defaultdict(int)
    for key, _, html in pages:
        if key is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(largest[html], key)
    parts = defaultdict(list)
    for r in rows:
        parts[r.page_id].append(r)
    assert len(parts) == len(pages)
    for key, url, html in pages:
        payload, own = (html or "").encode(), parts[key]
        to = largest[html] if key is not None and key < largest.get(html, -1) else None
        assert {r.refers_to for r in own} == {to} and {r.record_type for r in own} == {"revisit" if to else "response"}
        assert (own[0].payload_bytes, own[0].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert b"".join(r.chunk for r in own) == (b"" if to else payload)
        assert [r.chunk_no for r in own] == list(range(len(own))) and max(r.chunk_bytes for r in own) <= 512
        assert own[-1].last and own[-1].digest_so_far == hashlib.sha1(b"" if to else payload).hexdigest()
        if url and "\n" not in url:
            assert own[0].url == url


def test_no_pages(spark, scratch_dir):
    df = spark.createDataFrame([], PAGES)
    assert warc.read_archives(warc.write_archives(warc.page_chunks(df), scratch_dir)).count() == 0

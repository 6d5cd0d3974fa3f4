"""Archives read back against the pages that were written, and their format against the WARC rules."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

from timefeat.llm.archives import joined_ranges, read_records, write_archives

SCHEMA = "page_id long, url string, html string, payload string, share int"
LONG = "<p>é</p>" * 20


def archive(spark, scratch, rows):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return write_archives(pages, f"file://{scratch}/archives")


def expected(rows):
    out = Counter()
    for i, url, html in rows:
        payload = (html or "").encode()
        first = min((j for j, _, h in rows if (h or "").encode() == payload and j is not None), default=None)
        refers = first if len(payload) >= 100 and first != i else None
        kind = "response" if refers is None else "revisit"
        out[i, url, kind, refers, len(payload), hashlib.sha256(payload).hexdigest(), payload if refers is None else None] += 1
    return out


def test_round_trip(spark, scratch):
    texts = [LONG, "short", "short", LONG, None, "", LONG + "x", "a\r\n\r\nb" * 30, "WARC/1.1\r\n\r\n" * 20, LONG, "z" * 3_000_000, "y" * 99, "y" * 99, "y" * 100, "y" * 100]
    rows = [(9 + i, f"http://a.example/é {i}\r\n", t) for i, t in enumerate(texts)]
    rows += [(2, None, LONG), (None, "http://b.example/", LONG), (None, "", "n" * 200), (2, None, LONG)]
    index = archive(spark, scratch, rows)
    found = read_records(index, f"file://{scratch}/archives")
    assert Counter((r[0], r[1], r[2], r[3], r[4], r[5], None if r[6] is None else bytes(r[6])) for r in found.collect()) == expected(rows)
    some = read_records(index.filter("page_id in (9, 17)"), f"file://{scratch}/archives", payloads=False)
    assert sorted(r.page_id for r in some.collect()) == [9, 17]
    assert "payload" not in some.columns


def test_format_and_index(spark, scratch):
    index = archive(spark, scratch, [(i, f"http://a.example/{i}", LONG + str(i % 3)) for i in range(9)]).collect()
    for file in {r.file for r in index}:
        raw = Path(scratch, "archives", file).read_bytes()
        mine = sorted((r for r in index if r.file == file), key=lambda r: r.offset)
        assert [r.offset for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]
        assert len(raw) == sum(r.length for r in mine)
        for r in mine:
            record = gzip.decompress(raw[r.offset : r.offset + r.length])
            head, _, block = record.partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            assert head.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert len(block) == int(fields["Content-Length"]) + 4
            assert (fields["WARC-Type"], fields["WARC-Target-URI"]) == (r.record_type, r.url)


def test_neighbours_are_read_together():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 25, 5), ("a", 60, 5), ("b", 65, 5), ("b", 65, 5), ("b", 70, 100)]
    assert joined_ranges(places, gap=5, longest=50) == [("a", 0, 30, 3), ("a", 60, 65, 1), ("b", 65, 70, 2), ("b", 70, 170, 1)]
    assert joined_ranges([]) == []


def test_no_pages(spark, scratch):
    index = archive(spark, scratch, [])
    assert index.count() == 0
    assert read_records(index, f"file://{scratch}/archives").count() == 0

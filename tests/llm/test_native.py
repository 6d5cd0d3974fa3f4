"""URL filter, exact deduplication and shared lines against brute force on small made-up rows."""

import hashlib
from collections import Counter

import pytest

from timefeat.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from timefeat.llm.line_dedup import drop_shared_lines
from timefeat.llm.url_filter import judge_urls

# Extra columns are named like ones that the operators use themselves.
DOCS = "doc_id long, text string, kept string, name string, pos int, h int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 0, 1) for i, t in rows], DOCS)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


TEXTS = ["Same text", "same TEXT", "É", "é", "", None, "b" * 5000, "B" * 5000, "b" * 4999 + "c", "ab" * 9, "ab" * 8 + "ba", "x"]


@pytest.mark.parametrize("block_bytes,hash_bits", [(4096, 64), (4, 64), (4, 1)])
def test_exact_duplicates(spark, block_bytes, hash_bits):
    rows = list(enumerate(TEXTS)) + [(None, "x")]
    found = exact_duplicates(docs(spark, rows), block_bytes=block_bytes, hash_bits=hash_bits).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(lower(t), []).append(i)
    expected = set()
    for i, t in rows:
        group = groups[lower(t)]
        keep = max((x for x in group if x is not None), default=None)
        expected.add((i, keep, len(group), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
    assert len(found) == len(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = docs(spark, [(1, "a"), (1, "a"), (1, "b"), (2, "A"), (None, "c"), (None, "c")])
    left = drop_exact_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "c"), (1, "b"), (2, "A")]
    assert exact_duplicates(docs(spark, [])).count() == 0
    assert drop_exact_duplicates(docs(spark, [])).count() == 0


def test_shared_lines(spark):
    texts = ["Shared\nown %d\n\n shared \t" % i for i in range(3)] + ["SHARED", None, "", "\n\n", "own 1", "é\nÉ"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "shared\nlast"), (0, texts[0])]
    key = lambda line: lower(line).strip(" \t\n\x0b\x0c\r")
    holders = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    expected = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or holders[key(x)] < 4]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = drop_shared_lines(docs(spark, rows), min_documents=4)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected
    assert drop_shared_lines(docs(spark, [])).count() == 0


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("com", "", "block"), ("www.com", "/ok/", "allow"), (None, "/", "block")]
    listed = [("http://www.bad.net/page/?q=1",), ("HTTPS://Worse.net",), (None,), ("no address",)]
    urls = {
        "http://a.org/": ("org/", "allow"),
        "http://A.B.org/xyz?q": ("b.org/x", "block"),
        "http://ab.org/x": ("org/", "allow"),
        "http://a.org": (None, "allow"),
        "http://x.com#top": ("com", "block"),
        "http://www.com/ok/1": ("www.com/ok/", "allow"),
        "ftp://bad.net/page?q=1": (None, "block"),
        "http://bad.net/page?utm_source=x&q=1&gclid#top": (None, "block"),
        "http://bad.net/page?q=2": (None, "allow"),
        "http://bad.net/page": (None, "allow"),
        "http://worse.net?UTM_medium=a&utm_source=b": (None, "block"),
        "http://bad.net/page2": (None, "allow"),
        "http://worse.net/#a": (None, "block"),
        "http://worse.net/#a://b?c": (None, "block"),
        "worse.net": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(None if i == 3 else i, u, "k", "v") for i, u in enumerate([*urls, "http://a.org/"])], "page_id long, url string, key string, verdict string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    listed = spark.createDataFrame(listed, "url string")
    for blocks in (1 << 15, 1):  # one block lets nearly all keys pass to the exact join
        found = judge_urls(pages, rules, listed, blocks=blocks).collect()
        got = Counter((r.page_id, r.rule, r.verdict) for r in found)
        assert got == Counter((None if i == 3 else i, *urls[u]) for i, u in enumerate([*urls, "http://a.org/"]))
    assert judge_urls(pages.limit(0), rules, listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), listed.limit(0)).collect()} == {"allow"}

"""The filter audit against applying every order of the filters to small made-up documents."""

import re
from collections import Counter
from itertools import permutations

from timefeat.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, failed int, n int, same string"
WORDS = " ".join(f"w{i}" for i in range(60))


def failing(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }


def applied(rows, labels):
    """Every order, applied filter by filter to the documents of each part."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    docs = [(i, part or "", failing(text or "") | {"E": first[text or ""] < i}) for i, text, part in rows]
    out, in_all_orders = {}, Counter()
    for order in permutations("ABCDE"):
        left = docs
        for step, f in enumerate(order, 1):
            gone = [d for d in left if d[2][f]]
            left = [d for d in left if not d[2][f]]
            for part in {d[1] for d in docs}:
                mine = [d for d in docs if d[1] == part]
                removed = [d[0] for d in gone if d[1] == part]
                in_all_orders[part, f] += len(removed)
                out[part, "".join(order), step] = (
                    sum(d[1] == part for d in left),
                    len(removed),
                    sum(d[2][f] for d in mine) - len(removed),
                    sum(d[2][f] and sum(d[2].values()) == 1 for d in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                )
    return {(p, o, s): (*v, in_all_orders[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_every_order_of_filters(spark):
    texts = [
        WORDS, WORDS, WORDS, WORDS.upper(), WORDS + " $", "few words", "few words", "FEW | WORDS", None, "", "w " * 60, "w\x0b" * 60 + "#",
        "É" * 9, WORDS + "\xa0" + WORDS, "x\x85y " * 70, " \t" + WORDS + "\n", "A" * 100_000 + " b" * 100_000,
    ]
    rows = [(i, t, [None, "", "a", "b"][i % 7 % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 20, 1) if i % 5}
    docs = spark.createDataFrame([(*r, 7, 8, "x") for r in rows], DOCS)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None)], "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): tuple(r[3:]) for r in audit_filters(docs, marks).collect()}
    assert found == applied(rows, labels)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(*r, 7, 8, "x") for r in [(1, WORDS, "a"), (1, WORDS, "a"), (None, WORDS, "b")]], DOCS)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = audit_filters(docs, marks).filter("filter_order = 'ABCDE' and step = 5")
    assert {(r.part, r.kept, r.removed) for r in last.collect()} == {("a", 1, 1), ("b", 0, 1)}
    assert audit_filters(docs.limit(0), marks).count() == 0

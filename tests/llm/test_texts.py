"""Operators that read whole texts, against the tokenizers library, brute force and held-out rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from timefeat.llm import language, language_model, packing, quality, simhash, token_files, tokens, word_bpe
from timefeat.llm.components import connected_components

# Extra columns are named like ones that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, bits int, kept string, length int"

TEXTS = [
    "The quick brown fox.\n\nIt's 12345 o'clock,  isn't it?", "", None, "   \t\n", "ΣΊΣΥΦΟΣ Ünïcode ½ ² 中文字 😀😀 naïve",
    "a<|endoftext|>b <|startoftext|>", "a" * 3000, "ab " * 2500, "x\x1cy\x85z​   w", "don't WE'LL", "The quick brown fox.\n\nIt's 12345 o'clock,  isn't it?",
]


def docs(spark, rows):
    return spark.createDataFrame([(i, t, *more, 1, "k", 2) for i, t, *more in rows], DOCS)


def plain(spark, texts=TEXTS):
    return docs(spark, [(None if i == 3 else i, t, None, None) for i, t in enumerate(texts)])


def library(name):
    path = tokens.tokenizer_path(name)
    return Tokenizer.from_file(path), tokens.read_tokenizer(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_word_bpe_equals_the_library():
    t, spec = library(word_bpe.WORD_BPE)
    for room in (400_000, 5):  # a small memory forgets words all the time
        found = word_bpe.TextEncoder(spec, room).encode([x or "" for x in TEXTS])
        for text, (n, ids, decoded) in zip(TEXTS, found):
            expected = t.encode(text or "", add_special_tokens=False).ids
            assert (n, ids) == (len(expected), " ".join(map(str, expected)))
            assert decoded == t.decode(expected, skip_special_tokens=False)


def test_word_pairs_decide_as_exact_merging():
    t, spec = library(word_bpe.WORD_BPE)
    encoder, draw = word_bpe.WordEncoder(spec), random.Random(1)
    made = ["".join(draw.choices("aabcdeinorst", k=draw.randint(1, 14))) for _ in range(3000)]
    made += ["a" * n for n in range(1, 40)] + ["abab" * 500, "z"]
    coded = [w[:-1] + chr(ord(w[-1]) + 256) for w in made]
    exact = [t.encode(w, add_special_tokens=False).ids for w in made]
    assert encoder.encode(made) == exact
    assert encoder.merge(coded) == exact
    assert encoder.merge([]) == []


def test_byte_bpe_equals_the_library():
    t, spec = library(tokens.BYTE_BPE)
    for room in (400_000, 5):
        found = tokens.TextEncoder(spec, room).encode([x or "" for x in TEXTS])
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [t.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_pieces_in_use_are_encoded_once_and_rare_ones_are_forgotten():
    asked = []

    class Model:
        def tokenize(self, piece):
            asked.append(piece)
            return []

    class Library:
        model = Model()

        def get_vocab_size(self):
            return 0

    known = tokens.Pieces(Library(), 20)
    for i in range(200):
        assert known["often"] == known[f"rare{i}"] == b""
        assert len(known) + len(known.earlier) <= 20
    assert asked.count("often") == 1 and len(asked) == 201


def test_token_files_round_trip(spark, scratch):
    t, spec = library(tokens.BYTE_BPE)
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(plain(spark), path, spec)
    read = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    expected = {None if i == 3 else i: t.encode(x or "", add_special_tokens=False).ids + [0] for i, x in enumerate(TEXTS)}
    assert read == expected
    start = 0
    index = {r.doc_id: r for r in token_files.token_file_index(spark, path).collect()}
    for i in sorted(expected, key=lambda i: -1 if i is None else i):
        crc = zlib.crc32(np.array(expected[i], "<u4").tobytes())
        assert (index[i].start, index[i].n_tokens, index[i].ids_crc32) == (start, len(expected[i]), crc)
        start += len(expected[i])


def test_packing_places_every_token_once(spark):
    t, spec = library(tokens.BYTE_BPE)
    rows = packing.pack_documents(plain(spark), spec, size=64).collect()
    ids = {None if i == 3 else i: t.encode(x or "", add_special_tokens=False).ids + [1] for i, x in enumerate(TEXTS)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces, whole in [(by_doc[i], len(ids[i])) for i in ids] + [(s, None) for s in by_sequence.values()]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == whole if whole else end <= 64
    assert packing.pack_documents(plain(spark, []), spec).count() == 0


def test_shortest_pack_first():
    draw = random.Random(2)
    histogram = Counter(draw.randint(1, 100) for _ in range(5000))
    patterns = packing.pack_histogram(histogram, 100)
    placed = Counter()
    for count, lengths in patterns:
        assert count > 0 and sum(lengths) <= 100
        for x in lengths:
            placed[x] += count
    assert placed == histogram
    assert sum(c for c, _ in patterns) * 100 < 1.02 * sum(k * n for k, n in histogram.items())


def test_fingerprints():
    for text in [x or "" for x in TEXTS] + ["one two", "A b c d e f g a b c"]:
        w = words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(spark, monkeypatch):
    """Clusters of fingerprints a few bits apart, one of them large, among far ones."""
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(300)}
    for size in (2, 20, 600):
        x = draw.getrandbits(64)
        for _ in range(size):
            values.add(x)
            x ^= 1 << draw.randrange(64)
            if draw.random() < 0.7:
                x ^= 1 << draw.randrange(64)
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    root = np.arange(len(values))
    while not (root == (new := np.array([root[r].min() for r in near]))).all():
        root = new
    expected = {frozenset(values[root == r].view(np.int64).tolist()) for r in set(root.tolist())}
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    for split in (simhash.SPLIT_ABOVE, 8):
        monkeypatch.setattr(simhash, "SPLIT_ABOVE", split)
        found = {}
        for r in connected_components(simhash.fingerprint_links(rows)).collect():
            found.setdefault(r.root, {r.root}).add(r.node)
        alone = set(values.view(np.int64).tolist()) - set().union(*found.values())
        assert {frozenset(g) for g in found.values()} | {frozenset([v]) for v in alone} == expected


def test_components_of_chains(spark):
    chain = [(i, i + 1) for i in range(100)] + [(205, 200), (200, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {205: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_with_odd_rows(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(plain(spark)).collect()}
    assert found[10].component_id == 0 and found[1].component_id == found[2].component_id == found[None].component_id == 1
    assert found[2].fingerprint == "0" * 16
    assert simhash.near_duplicates(plain(spark, [])).count() == 0


def sentence(draw, lang, n=30):
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ska", "dro", "gni", "vu"], "cc": ["éa", "où", "ça", "ni"]}[lang]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(n))


def test_language_on_held_out_rows(spark):
    draw = random.Random(4)
    rows = [(i, sentence(draw, k), k, None) for i, k in enumerate(draw.choices(["aa", "bb", "cc"], k=300))]
    model = language.train(docs(spark, rows[:200] + [(900, None, "aa", None), (901, "123", "dd", None), (902, "lo", None, None)]))
    odd = [(None, "", None, None), (1000, "12 34!", None, None), (1001, None, None, None)]
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.predict(docs(spark, rows[200:] + odd), model).collect()]
    truth = {i: k for i, _, k, _ in rows}
    assert sum(truth[i] == k for i, k, _ in found if i in truth) >= 97
    assert sorted((k, s) for i, k, s in found if i not in truth) == [("und", 0.0)] * 3
    assert all(0 <= s <= 1 for *_, s in found)
    assert language.train(docs(spark, [])) is None
    assert language.predict(plain(spark), None).filter("lang_pred != 'und'").count() == 0


@pytest.mark.parametrize("block_tokens", [100, 2_000_000])
def test_scores(spark, block_tokens):
    draw = random.Random(5)
    rows = [(i, " ".join(w for _ in range(draw.randint(5, 30)) for w in draw.choice(["a B", "c d", "e f g", str(draw.random())]).split()), None, None) for i in range(200)]
    rows += [(None, "a b", None, None), (500, None, None, None), (501, "", None, None), (7, rows[7][1], None, None)]
    held = lambda i: i is not None and i % 5 == 1
    found = language_model.score_texts(docs(spark, rows), F.col("doc_id") % 5 == 1, block_tokens=block_tokens).collect()
    own = {i: [*words(t), None] for i, t, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if not held(i) for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        w = own[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(w), sum(counts[x] > 0 for x in w), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w))
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
    assert language_model.score_texts(docs(spark, []), F.lit(False)).count() == 0
    assert language_model.score_texts(docs(spark, rows), F.lit(True)).count() == len(rows)


def test_probabilities_add_up_to_one():
    """After each context, seen or not, over all tokens and one that stands for the unseen ones."""
    pairs = Counter({("a", "b"): 6, ("a", "c"): 2, ("b", "a"): 7, ("c", "a"): 1})
    alone = {"a": 8, "b": 6, "c": 2}
    n, random_share = sum(alone.values()), 1 / (len(alone) + 1)
    held_back = pd.DataFrame({"bucket": [0, 1, 4], "after": [-1000, 0, -8], "alone": [-8, -8, -16], "n": [3, 2, 9]})
    weights = language_model.learn_weights(held_back, random_share)
    for context in ("a", "b", "c", "unseen"):
        seen = sum(k for (x, _), k in pairs.items() if x == context)
        w = weights[math.ceil(math.log2(seen + 1))]
        p = [w @ [pairs[context, t] / max(seen, 1), alone.get(t, 0) / n, random_share] for t in (*alone, "other")]
        assert sum(p) == pytest.approx(1)


def test_quality(spark):
    good = " ".join(map(str, range(60)))
    rows = [(i, good, None, "good") for i in range(40)] + [(100 + i, "few words", None, "bad") for i in range(40)]
    rows += [(200, good, None, "bad"), (201, "few", None, "good"), (202, good, None, None), (203, None, None, "tiny"), (204, good, None, "tiny"), (None, "a b c " * 30, None, "good")]
    found = {r.doc_id: r for r in quality.judge_quality(docs(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert [found[i].kept for i in (0, 100, 200, 201, 202, 203, None)] == [True, False, False, False, True, False, False]
    assert found[200].host_failure_rate > 0.5 > found[0].host_failure_rate
    assert quality.judge_quality(docs(spark, [])).count() == 0
    assert quality.measure("x y z\nx y z\n \n#a|\nx y z w") == (11, 13, 2, 1, 9)


def test_pipeline_stages(spark):
    draw = random.Random(6)
    rows = [(i, sentence(draw, k, 80), k, f"s{i % 3}") for i, k in enumerate(draw.choices(["aa", "bb"], k=60))]
    rows += [(100, rows[0][1].upper(), rows[0][2], "s0"), (101, "short", "aa", "s0"), (102, None, None, None), (None, "", "aa", "s1")]
    left = table = docs(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, "")
        assert left.columns == table.columns or name == "packing"
    kept = {r.doc_id for r in left.collect()}
    assert kept == set(range(1, 60)) | {100}
    empty = table.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, "")
    assert empty.count() == 0


def test_corpus_without_language_labels(spark):
    texts = ["some words", "中文", "12 34!", "", None, "123 é"]
    table = docs(spark, [(i, t, None, "s") for i, t in enumerate(texts)] + [(None, "more words", None, "s")])
    left = corpus_pipeline.language(spark, table, "")
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {0, 1, 5, None}


def test_stages_with_null_and_repeated_ids(spark):
    draw = random.Random(7)
    texts = {i: sentence(draw, "aa", 80) for i in (None, 7)}
    rows = [(i, x, "aa", None) for i, t in texts.items() for x in (t, t.upper(), t, "few words", "12")]
    left = docs(spark, rows)
    for stage, n in ((corpus_pipeline.language, 8), (corpus_pipeline.quality, 6), (corpus_pipeline.near_dedup, 2)):
        left = stage(spark, left, "")
        assert left.count() == n
    assert {r.doc_id: r.text.lower() for r in left.collect()} == texts

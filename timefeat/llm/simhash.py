"""Near-duplicate detection by SimHash fingerprints in a Gray-order hierarchical index.

Two fingerprints that differ in two bits at most agree on two of four bands of 16 bits.
The upper nodes of the index are the patterns of such a pair of bands. Below a node, the
fingerprints are sorted by their rank in Gray order, which puts similar ones side by side;
runs of them form nodes that keep the bits on which all members agree, and a pair of nodes
is dropped as a whole once these bits differ too often.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.components import connected_components
from timefeat.llm.text import map_texts, stored
from timefeat.sources import tables

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Larger groups below an upper node are divided by two more bands of 8 bits; 16 free bits remain,
# so that a group has 65,536 fingerprints at most.
SPLIT_ABOVE = 4096
_FAN = 16
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits; each is set when more than half of the shingles' hashes have it set. No words: zero."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()  # splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    digest, n = xxhash.xxh64_intdigest, len(words) - shingle_words + 1
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        octets = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, bits): the fingerprint of each whole text as a signed long."""

    def start():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, {"doc_id": id_col}, text_col, "bits long", start)


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _masks(width: int, bands: int, free: int) -> list[int]:
    """Masks of *bands* bands of *width* bits from bit *free* on, without any two of them."""
    band = [((1 << width) - 1) << (free + width * i) for i in range(bands)]
    return [a | b for a, b in combinations(band, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _upper_nodes(values: DataFrame) -> DataFrame:
    """Rows (node, pattern, part, bits): *values* below every upper node that holds two or more of them."""
    nodes = F.array(*[F.struct(F.lit(i).alias("node"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(_masks(16, 4, 0))])
    placed = values.select("bits", F.explode(nodes).alias("x")).select(
        "bits", "x.node", "x.mask", F.col("bits").bitwiseAND(F.col("x.mask")).alias("pattern")
    )
    sizes = placed.groupBy("node", "pattern").agg(F.count("*").alias("size")).filter("size > 1")
    grouped = placed.join(sizes, ["node", "pattern"])
    small = grouped.filter(F.col("size") <= SPLIT_ABOVE).select("node", "pattern", F.lit(0).cast("long").alias("part"), "bits")
    # The free bits of a node are two bands of 16; both together have four bands of 8.
    parts = []
    for node, mask in enumerate(_masks(16, 4, 0)):
        free = [i for i in range(8) if not mask >> (8 * i) & 1]
        for a, b in combinations(free, 2):
            parts.append(F.struct(F.lit(node).alias("n"), F.lit(_signed(255 << 8 * a | 255 << 8 * b)).alias("m")))
    own = F.filter(F.array(*parts), lambda p: p.n == F.col("node"))
    large = (
        grouped.filter(F.col("size") > SPLIT_ABOVE)
        .select("node", "pattern", "bits", F.posexplode(own).alias("k", "p"))
        .select(
            (F.col("node") + 10 * (F.col("k") + 1)).alias("node"),
            "pattern",
            F.col("bits").bitwiseAND(F.col("p.m")).alias("part"),
            "bits",
        )
    )
    return small.unionByName(large)


def similar_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of the pairs in *values* (unsigned, in Gray order) within *max_bits* bits.

    Nodes of 16 members keep the bits on which all members agree. Pairs of nodes go down from
    the top and end where these bits differ in more than *max_bits* places.
    """
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > _FAN:
        pattern, agree = levels[-1]
        firsts = np.arange(0, len(pattern), _FAN)
        ones = np.bitwise_and.reduceat(pattern | ~agree, firsts)
        zeros = np.bitwise_and.reduceat(~pattern | ~agree, firsts)
        all_agree = np.bitwise_and.reduceat(agree, firsts)
        same = (ones | zeros) & all_agree
        levels.append((ones & same, same))
    i, j = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        pattern, agree = levels[depth]
        near = np.bitwise_count((pattern[i] ^ pattern[j]) & agree[i] & agree[j]) <= max_bits
        i, j = i[near], j[near]
        if depth:
            below = len(levels[depth - 1][0])
            steps = np.arange(_FAN)
            i, j = np.broadcast_arrays(i[:, None, None] * _FAN + steps[:, None], j[:, None, None] * _FAN + steps)
            i, j = i.ravel(), j.ravel()
            inside = (i <= j) & (j < below)
            i, j = i[inside], j[inside]
    apart = i < j
    return i[apart], j[apart]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of *n* positions reaches over the pairs (i, j)."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _links(max_bits: int):
    """A task's links (a, b) below the upper nodes, whose members arrive side by side in Gray order."""

    def of(keys: np.ndarray, bits: np.ndarray):
        change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        bounds = np.concatenate([[0], change, [len(bits)]])
        sizes = np.diff(bounds)
        found = []
        for first, size in zip(bounds[:-1][sizes > _FAN].tolist(), sizes[sizes > _FAN].tolist()):
            i, j = similar_pairs(bits[first : first + size], max_bits)
            root = _roots(size, i, j)
            moved = np.flatnonzero(root != np.arange(size))
            found.append((first + moved, first + root[moved]))
        small = np.repeat(np.where(sizes <= _FAN, np.arange(len(sizes)), -1), sizes)
        for lag in range(1, _FAN):  # small groups all at once
            near = (small[lag:] == small[:-lag]) & (small[lag:] >= 0) & (np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= max_bits)
            at = np.flatnonzero(near)
            if len(at):
                found.append((at + lag, at))
        a, b = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))
        return pa.RecordBatch.from_arrays([pa.array(bits[a].view(np.int64)), pa.array(bits[b].view(np.int64))], names=["a", "b"])

    def run(batches):
        keys, bits = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            new = np.stack([batch.column(k).to_numpy() for k in ("node", "pattern", "part")], axis=1)
            keys = np.concatenate([keys, new])
            bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
            if not len(keys):
                continue
            last = len(keys) - int(np.argmin((keys[::-1] == keys[-1]).all(axis=1)))  # the last group may go on
            last = 0 if (keys == keys[-1]).all() else last
            if last:
                yield of(keys[:last], bits[:last])
                keys, bits = keys[last:], bits[last:]
        if len(keys):
            yield of(keys, bits)

    return run


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct *bits* that connect all fingerprints within *max_bits* (2 at most) of each other.

    Below each node only as many pairs are returned as connect its members.
    """
    if max_bits > 2:
        raise ValueError("the upper nodes hold for two differing bits at most")
    placed = _upper_nodes(values).withColumn("node", F.col("node").cast("long"))
    in_order = placed.repartition("node", "pattern", "part").sortWithinPartitions("node", "pattern", "part", gray_rank(F.col("bits")))
    return in_order.mapInArrow(_links(max_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The group of near-duplicates of each document, one row for each input row.

    Returns (doc_id, fingerprint, component_id): documents are linked when their fingerprints
    differ in *max_bits* bits at most, and *component_id* is the smallest id that links reach. A text
    without words, also a null one, has fingerprint zero and is linked like any other. Null
    ids are passed over where the smallest id is sought. Repeated rows share a group. Other
    columns are not read.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    values = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(values.select("bits"), max_bits))
    rooted = values.join(roots, values["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(tables.read(spark, folder, "documents"))

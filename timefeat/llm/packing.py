"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut at multiples of the sequence length. The pieces' lengths form a histogram
with one bin for each length, whatever the size of the corpus. Shortest-pack-first places the
lengths, longest first, into the pack that is filled least, and keeps counts of packing
patterns instead of packs. Pieces then take the places of their length by rank.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timefeat.llm.text import map_texts, stored
from timefeat.llm.tokens import read_tokenizer, tokenizer_path, worker_encoder
from timefeat.sources import tables

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (count, lengths) that hold every piece of *histogram* (length: count) once."""
    packs: list[tuple[int, int, tuple[int, ...]]] = []  # tokens, count, lengths; the shortest first
    full = []

    def put(tokens, count, lengths):
        if tokens == size:
            full.append((count, lengths))
        elif count:
            heapq.heappush(packs, (tokens, count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                tokens, count, lengths = heapq.heappop(packs)
                used = min(left, count)
                put(tokens, count - used, lengths)
                put(tokens + length, used, (*lengths, length))
                left -= used
            else:
                many = min(left, size // length)
                new = left // many
                put(many * length, new, (length,) * many)
                left -= new * many
    return full + [(count, lengths) for _, count, lengths in packs]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Columns (length, first rank, first sequence, offset), sorted: runs of pieces of one length."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_documents(
    docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, size: int, end_id: int
) -> DataFrame:
    """Rows (doc_id, start, length, ids_crc32, doc_tokens): the pieces of each encoded document."""

    def start():
        encoder = worker_encoder(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()

        def compute(texts):
            coded = [memoryview(ids + end) for ids in encoder.encode(texts)]
            crcs = [[zlib.crc32(c[i : i + 4 * size]) for i in range(0, len(c), 4 * size)] for c in coded]
            return [len(c) // 4 for c in coded], crcs

        return compute

    cut = map_texts(docs, {"doc_id": id_col}, text_col, "doc_tokens long, crcs array<long>", start)
    begin = F.col("piece").cast("long") * size
    return cut.select("doc_id", "doc_tokens", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        "doc_id",
        begin.alias("start"),
        F.least(F.col("doc_tokens") - begin, F.lit(size)).alias("length"),
        "ids_crc32",
        "doc_tokens",
    )


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add *rank*, 0, 1, ... among the pieces of a length, without bringing a length into one task."""
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    local = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    base = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (
        pieces.withColumn("local", F.row_number().over(local) - 1)
        .join(base, ["length", "part"])
        .withColumn("rank", F.col("base") + F.col("local"))
        .drop("base", "local", "part")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """The place of every piece of every document in sequences of at most *size* tokens.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): *start* and
    *length* in the document's ids, *offset* in the sequence. Each document ends with *end_id*;
    a null or empty text gives that id alone. Pieces fill a sequence without gaps. Null ids and
    repeated rows are packed like others; an empty table gives no rows. Other columns are not
    read. The driver holds the histogram and the patterns, which depend on *size* alone.
    """
    ranked = _ranked(cut_documents(docs, tokenizer_json, id_col, text_col, size, end_id))
    histogram = {r.length: r.n for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(pack_histogram(histogram, size))

    def place(batches):
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(places[at, 3])],
                names=[*kept, "sequence_id", "offset"],
            )

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    doc_id = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(
        place,
        f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(tables.read(spark, folder, "documents"), read_tokenizer(tokenizer_path()))

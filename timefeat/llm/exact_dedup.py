"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and numbered, so that every block has an integer name. Adjacent names are
then paired, the distinct pairs are numbered in the same way, and so on, until one
name is left for each text. Two texts end with the same name in the same round
exactly when they are equal: names come from comparing values, not from a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import NO_ID, ascii_lower, stored
from timefeat.sources import tables

BLOCK_BYTES = 4096


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int, hash_bits: int) -> DataFrame:
    """Rows (row_id, text_sha256, n, pos, h, block): the blocks of each normalised text."""
    body = ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary")

    def cut(x):
        last = F.greatest(F.ceil(F.octet_length(x) / block_bytes), F.lit(1)).cast("int") - 1
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(x, i * block_bytes + 1, F.lit(block_bytes)))
        return F.struct(F.sha2(x, 256).alias("text_sha256"), blocks.alias("blocks"))

    # The text is the argument of an outer transform, so that it is normalised once and not for each block.
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("row_id"), F.explode(F.transform(F.array(body), cut)).alias("x")
    ).select("row_id", "x.text_sha256", F.size("x.blocks").alias("n"), "x.blocks")
    h = F.xxhash64("block")
    return texts.select("row_id", "text_sha256", "n", F.posexplode("blocks").alias("pos", "block")).withColumn(
        "h", h if hash_bits == 64 else F.pmod(h, F.lit(2**hash_bits))
    )


def _numbered(values: DataFrame) -> DataFrame:
    """Add a unique integer *name* to each distinct row; sorting makes a recomputed task give the same names."""
    return values.distinct().sortWithinPartitions(*values.columns).withColumn("name", F.monotonically_increasing_id())


def text_identities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, hash_bits: int = 64
) -> DataFrame:
    """Rows (row_id, text_sha256, level, name); (level, name) is equal for equal texts only.

    A block's hash stands in for the block when names are joined back to documents,
    so that texts are shuffled once. If two distinct blocks share a hash, the join
    compares the blocks themselves. *hash_bits* is lowered in tests to force that case.
    """
    blocks = _blocks(docs, id_col, text_col, block_bytes, hash_bits)
    keys = ["h"]
    names = stored(_numbered(blocks.select("h", "block")).select("h", "name"), "block-names")
    if not names.groupBy("h").count().filter("count > 1").isEmpty():
        keys = ["h", "block"]
        names = stored(_numbered(blocks.select("h", "block")), "block-names")
    address = ["row_id", "text_sha256", "n"]
    named = stored(blocks.select(*address, "pos", *keys).join(names, keys).select(*address, "pos", "name"), "named")

    finished, level = [], 0
    while True:
        finished.append(
            named.filter("n = 1").select("row_id", "text_sha256", F.lit(level).alias("level"), "name").distinct()
        )
        longer = named.filter("n > 1")
        if longer.isEmpty():
            break
        pairs = longer.groupBy(*address, F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("a"),
            F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("b"),
        )
        named = stored(
            pairs.join(_numbered(pairs.select("a", "b")), ["a", "b"]).select(
                "row_id", "text_sha256", F.expr("(n + 1) div 2").cast("int").alias("n"), "pos", "name"
            ),
            "named",
        )
        level += 1
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, hash_bits: int = 64
) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    Returns (doc_id, keep_id, group_size, kept, text_sha256). Texts are equal when
    identical after lower-casing A-Z; the largest id stays. A null text is empty. A
    null id is smaller than any other. Rows that repeat both id and text are one
    document and give one row. An empty table gives an empty result. Other columns
    are not read.
    """
    ids = text_identities(docs, id_col, text_col, block_bytes, hash_bits)
    groups = ids.groupBy("level", "name").agg(F.max("row_id").alias("keep"), F.count("*").alias("group_size"))
    real = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return ids.join(groups, ["level", "name"]).select(
        real("row_id").alias("doc_id"),
        real("keep").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """*docs* with one document of each group of equal texts, all columns as they were."""
    verdicts = stored(exact_duplicates(docs, id_col, text_col), "exact-duplicates")
    dropped = verdicts.filter(~F.col("kept")).select(F.col("doc_id").alias(id_col), "text_sha256")
    repeated = not docs.groupBy(id_col).count().filter("count > 1").isEmpty()
    if not repeated:
        same = docs[id_col].eqNullSafe(dropped[id_col])
        return docs.join(dropped, same, "left_anti")
    sha = F.sha2(ascii_lower(F.coalesce(docs[text_col], F.lit(""))), 256)
    left = docs.join(dropped, docs[id_col].eqNullSafe(dropped[id_col]) & (sha == dropped["text_sha256"]), "left_anti")
    return left.dropDuplicates([id_col, text_col])


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, with the document that stays."""
    return exact_duplicates(tables.read(spark, folder, "documents"))

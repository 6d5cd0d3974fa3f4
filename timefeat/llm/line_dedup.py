"""Removal of lines that many documents share.

Lines are normalised, exploded and hashed; the distinct documents of each hash are
counted, lines over the threshold go, and each text is put together again from the
positions that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.text import SPACES, ascii_lower, stored
from timefeat.sources import tables

MIN_DOCUMENTS = 10


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Each document without the lines that at least *min_documents* documents hold.

    Returns (doc_id, text, n_lines, n_dropped), one row for each input row. Lines are
    compared without surrounding white space and with A-Z lower-cased; blank lines
    always stay. A null or empty text is one empty line. Each row counts as a document,
    repeated rows too. Keys are 64-bit hashes: the chance that a given line is taken for
    a shared one is the number of shared lines divided by 2^64. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = F.transform(
        F.split(ascii_lower(F.col("text")), "\n"),
        lambda x: F.when(F.btrim(x, F.lit(SPACES)) != "", F.xxhash64(F.btrim(x, F.lit(SPACES)))),
    )
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), keys.alias("keys"))
    shared = stored(
        keyed.select(F.explode(F.array_distinct("keys")).alias("key"))
        .filter("key is not null")
        .groupBy("key")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("key"),
        "shared-lines",
    )
    dropped = (
        keyed.select("doc_id", "text_key", F.posexplode("keys").alias("pos", "key"))
        .filter("key is not null")
        .join(shared, "key")
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    lines = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return (
        texts.join(
            dropped, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text")), "left"
        )
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(rest, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def drop_shared_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without shared lines: line counts and the hash of what is left."""
    return drop_shared_lines(tables.read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )

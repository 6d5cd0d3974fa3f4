"""Token ids of a corpus as ORC files.

Ids are written in ascending order of document id, one row for each document. ORC keeps
them in stripes with integer run-length encoding; row indexes and a Bloom filter on the
document id let a reader skip stripes, and large files are read stripe by stripe in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timefeat.llm.text import map_texts, stored
from timefeat.llm.tokens import read_tokenizer, tokenizer_path, worker_encoder
from timefeat.session import run_dir
from timefeat.sources import tables

SCHEMA = "doc_id long, ids array<int>"
END_OF_DOCUMENT = 0
ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_OF_DOCUMENT
) -> None:
    """Encode whole texts and write (doc_id, ids) to new ORC files at *path*, ordered by doc_id.

    Each document ends with *end_id*. A null text is empty and gives that id alone. Null
    document ids come first; repeated rows are written as often as they occur. Other columns
    are not read.
    """

    def start():
        encoder = worker_encoder(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()

        def compute(texts):
            coded = [ids + end for ids in encoder.encode(texts)]
            offsets = np.cumsum([0, *(len(c) // 4 for c in coded)])
            values = np.frombuffer(b"".join(coded), "<i4")
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))]

        return compute

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    map_texts(ordered, {"doc_id": "doc_id"}, "text", "ids array<int>", start).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, ids); a filter on doc_id skips stripes and row groups by their indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def _digest(batches):
    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy()
        values = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
        crc = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()), pa.array(crc, pa.int64())],
            names=["file", "doc_id", "n_tokens", "ids_crc32"],
        )


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids begin in the corpus, as (doc_id, start, n_tokens, ids_crc32), from the files.

    A file holds a range of document ids, so positions are running sums within a file on top
    of the totals of the files before it.
    """
    files = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids")
    rows = stored(files.mapInArrow(_digest, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-index")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    in_file = before.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32")
    placed = rows.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    totals = placed.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
    starts = totals.select(
        "file", F.coalesce(F.sum("total").over(before.orderBy(F.col("first_id").asc_nulls_first())), F.lit(0)).alias("base")
    )
    return placed.join(starts, "file").select("doc_id", (F.col("base") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to ORC files and list them as read back from there."""
    path = run_dir(spark, "token-files")
    write_token_files(tables.read(spark, folder, "documents"), path, read_tokenizer(tokenizer_path()))
    return token_file_index(spark, path)

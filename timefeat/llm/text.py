"""Column expressions and storage helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from timefeat.session import run_dir

# The white space that separates words and surrounds lines: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Stands for a null document id where ids are compared; real ids are larger.
NO_ID = -(2**63)

ROW_KEY = "_row_key"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes Spark's faster ``lower``."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write *df* to a new folder in the cluster's shared folder and read it back.

    Cuts the lineage: later jobs read these files and survive lost executors.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """*docs* with the column ``ROW_KEY``, which is equal for rows of the same id, text and source only.

    Tells rows apart whose id is null or repeated. Keys are in the order of the ids, null ids last.
    """
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.withColumn(ROW_KEY, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text.alias("sha256"), "source"))


def without_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """*docs* without the rows that *verdicts* (doc_id, kept) reject, where doc_id holds values of ``ROW_KEY``."""
    rejected = verdicts.filter("not kept").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.col(ROW_KEY) == F.col("_rejected"), "left_anti")


# Bytes of text that a task handles at a time; a longer text is handled alone.
_PART_BYTES = 8 << 20


def _parts(batch: pa.RecordBatch):
    """Slices of *batch* whose last column holds about ``_PART_BYTES`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + _PART_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def map_texts(docs: DataFrame, keep: dict[str, str], text_col: str, columns: str, start: Callable) -> DataFrame:
    """Compute *columns* (a DDL schema) from whole texts in Arrow batches.

    *keep* maps new names to columns of *docs* that are passed on. *start* is called once
    in each task and returns a function that turns a list of texts (null: empty) into a
    list of columns. A few megabytes of text are handled at a time.
    """
    kept = docs.select(*[F.col(old).alias(new) for new, old in keep.items()])
    made = docs.sparkSession.createDataFrame([], columns).schema
    schema = StructType([*kept.schema.fields, *made.fields])

    def run(batches):
        compute = start()
        for batch in (part for whole in batches for part in _parts(whole)):
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            arrays = [pa.array(v, to_arrow_type(f.dataType)) for v, f in zip(compute(texts), made.fields)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=schema.names)

    texts = docs.select(*[F.col(old).alias(new) for new, old in keep.items()], F.col(text_col).alias("_text"))
    return texts.mapInArrow(run, schema)

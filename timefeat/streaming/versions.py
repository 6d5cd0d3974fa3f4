"""Rows that are written again whenever they change; readers take the newest version of each.

Every write adds a folder. Once ``FAN_IN`` folders of one level have come together, their newest rows are written as one
folder of the next level. A reader so merges a few folders for each level, and the levels grow with the logarithm of the
writes. A folder's name, ``level-first-last-id``, says which writes it holds. It counts once it is complete and until a
merged folder covers it. Nothing is deleted, so readers are never disturbed; covered folders may be removed at any time.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE = "_write"
FAN_IN = 8


class Folder(NamedTuple):
    level: int
    first: int
    last: int
    path: str


def _folders(spark: SparkSession, path: str) -> tuple[list[Folder], int]:
    """The folders that hold all current rows, and the number of the last write."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return [], -1
    found = [(*map(int, s.getPath().getName().split("-")[:3]), f"{path}/{s.getPath().getName()}") for s in fs.listStatus(root)]
    live: list[Folder] = []
    for f in sorted(map(Folder._make, found), reverse=True):  # merged folders first
        covered = any(g.first <= f.first and f.last <= g.last for g in live)
        if not covered and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{f.path}/_SUCCESS")):
            live.append(f)
    return live, max((f[2] for f in found), default=-1)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(WRITE)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def write(rows: DataFrame, path: str, keys: list[str], fan_in: int = FAN_IN) -> None:
    """Store *rows* as the newest versions of the rows that *keys* identify. One writer at a time."""
    spark = rows.sparkSession
    number = _folders(spark, path)[1] + 1
    rows.withColumn(WRITE, F.lit(number).cast("long")).write.parquet(f"{path}/0-{number}-{number}-{uuid.uuid4().hex}")
    level = 0
    while len(same := [f for f in _folders(spark, path)[0] if f.level == level]) >= fan_in:
        merged = _newest(spark.read.parquet(*[f.path for f in same]), keys)
        level += 1
        merged.write.parquet(f"{path}/{level}-{min(f.first for f in same)}-{max(f.last for f in same)}-{uuid.uuid4().hex}")


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every row."""
    return _newest(spark.read.parquet(*[f.path for f in _folders(spark, path)[0]]), keys).drop(WRITE)

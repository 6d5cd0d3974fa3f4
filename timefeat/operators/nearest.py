"""Exact nearest neighbours by cosine similarity, searched in blocks.

Queries and items are dealt into blocks of bounded size. Each pair of blocks meets in one
task as two matrices; their product holds all similarities, of which only the best few of
each query leave the task. No pair is ever written out, and no side has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timefeat import timeutil as tu

# Rows of one side that meet in a task, and queries whose similarities are held at a time.
BLOCK = 4096
_ROWS = 256

# Similarities are compared after rounding to this many decimals; equal ones are ranked by item id.
DECIMALS = 9


def usable(vector: Column) -> Column:
    """Whether *vector* has a direction: finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def midnight_versions(rows: DataFrame, key: str, value: str, ttl, time_col: str = "timestamp") -> DataFrame:
    """Rows (key, day, value): the value that counts at each UTC midnight, *day* being its number since 1970.

    It is that of the latest row at or before the midnight, even if null, until the row is *ttl* old. Of the rows between two
    midnights only the last can count, so a key is reduced to one row for each day before its rows meet.
    """
    day, us = tu.US_PER_DAY, tu.ts_us(time_col)
    up = lambda t: tu.index_of(t + (day - 1), day)
    latest = (
        rows.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, up(us).alias("_first"))
        .agg(F.max(F.struct(us.alias("us"), F.col(value).alias("value"))).alias("_row"))
    )
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_first"))
    expires = up(F.col("_row.us") + tu.micros(ttl))
    lasting = latest.withColumn("_end", F.least(F.coalesce(following, expires), expires)).where("_end > _first")
    return lasting.select(key, F.explode(F.sequence("_first", F.col("_end") - 1)).alias("day"), F.col("_row.value").alias(value))


def _directions(table: pa.Table, column: str) -> np.ndarray:
    """Unit vectors as a matrix; the largest component is divided out first, so that no square overflows."""
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = values.reshape(table.num_rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def best_of_block(queries: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(item positions, similarities) of the *k* best items of each query; of equal ones the first."""
    k, n = min(k, len(items)), len(items)
    at, similarity = np.empty((len(queries), k), np.int64), np.empty((len(queries), k))
    for i in range(0, len(queries), _ROWS):
        found = queries[i : i + _ROWS] @ items.T
        # One whole number per pair that orders by similarity first and position second.
        order = -np.rint(found * 10**DECIMALS).astype(np.int64) * n + np.arange(n)
        best = np.sort(np.partition(order, k - 1, axis=1)[:, :k], axis=1) % n
        at[i : i + _ROWS], similarity[i : i + _ROWS] = best, np.take_along_axis(found, best, axis=1)
    return at, similarity


def most_similar(
    queries: DataFrame, items: DataFrame, k: int, query_id: str, item_id: str, query_vector: str, item_vector: str, within: str, block: int = BLOCK
) -> DataFrame:
    """The *k* items most similar to each query among those with the same value of *within*.

    Returns (query_id, within, rank, item_id, cosine_similarity). Vectors without a direction and pairs of different length
    give no candidate; equal similarities are ranked by item id. Ids must be unique for each value of *within*.
    """

    def dealt(df, ident, vector, side):
        df = df.where(usable(F.col(vector))).select(F.col(ident), F.col(within), F.col(vector), F.size(vector).alias("_size"))
        most = df.groupBy(within).count().agg(F.max("count")).first()[0] or 0
        blocks = max(1, -(-most // block))
        return df.withColumn(side, F.pmod(F.xxhash64(ident), F.lit(blocks))), blocks

    left, left_blocks = dealt(queries, query_id, query_vector, "_q")
    right, right_blocks = dealt(items, item_id, item_vector, "_i")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    meet = [within, "_size", "_q", "_i"]
    left = left.withColumn("_i", every(right_blocks)).groupBy(*meet)
    right = right.withColumn("_q", every(left_blocks)).groupBy(*meet)
    kind = lambda df, c: df.schema[c].dataType.simpleString()
    columns = f"`{query_id}` {kind(queries, query_id)}, `{within}` {kind(queries, within)}, `{item_id}` {kind(items, item_id)}, cosine_similarity double"
    names = [query_id, within, item_id, "cosine_similarity"]

    def candidates(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not (asked.num_rows and known.num_rows):
            return pa.table([asked.column(query_id)[:0], asked.column(within)[:0], known.column(item_id)[:0], pa.array([], pa.float64())], names)
        known = known.sort_by(item_id)
        at, similarity = best_of_block(_directions(asked, query_vector), _directions(known, item_vector), k)
        rows = pa.array(np.repeat(np.arange(len(at)), at.shape[1]))
        return pa.table(
            [asked.column(query_id).take(rows), asked.column(within).take(rows), known.column(item_id).take(pa.array(at.ravel())), pa.array(similarity.ravel())],
            names,
        )

    found = left.cogroup(right).applyInArrow(candidates, columns)
    order = Window.partitionBy(query_id, within).orderBy(F.round("cosine_similarity", DECIMALS).desc(), item_id)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(query_id, within, "rank", item_id, "cosine_similarity")

"""Time blocks: split one key's ordered rows into independent window tasks.

A trailing-window function over ``Window.partitionBy(key)`` sends every row of
a key to one task, so a key holding a large share of the data becomes a
straggler. Partitioning by ``(key, block)`` instead bounds each task by the
block length; rows in the last ``span`` positions of a block are also copied
into the next block as read-only context, so every frame of up to ``span``
positions back still sees all of its rows. Context copies are dropped after
the window, so each row is produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_blk"
CONTEXT = "_ctx"


def block_size(span: int, minimum: int = 1) -> int:
    """Default block length: four frames long, so copies stay under a quarter."""
    return max(4 * (span + 1), minimum)


def with_blocks(df: DataFrame, order_col: str, span: int, block: int) -> DataFrame:
    """Add ``_blk`` and ``_ctx``; rows near a block end are duplicated as context."""
    if span > block:
        raise ValueError("block must be at least as long as the window span")
    o = F.col(order_col)
    home = ((o - F.pmod(o, F.lit(block))) / F.lit(block)).cast("long")
    if span <= 0:
        return df.withColumn(BLOCK, home).withColumn(CONTEXT, F.lit(False))
    tail = F.pmod(o, F.lit(block)) >= F.lit(block - span)
    blocks = F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))
    return (
        df.withColumn("_home_blk", home)
        .withColumn(BLOCK, F.explode(blocks))
        .withColumn(CONTEXT, F.col(BLOCK) != F.col("_home_blk"))
        .drop("_home_blk")
    )

"""Compaction of lifetime partials: all history before a cutoff rolled into one row per key.

A lifetime read at or after the cutoff combines the key's compacted row
with the daily tiles from the cutoff on, so old history is never rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg

AMOUNT_AGGS = [Agg("amt", "max", None), Agg("amt", "sum", None)]


def compact(events: DataFrame, key: str, cutoff, lifetime_start) -> DataFrame:
    """One row per key: count, non-null count, sum and max of ``amt`` in ``[lifetime_start, cutoff)``."""
    ev = events.where(
        (F.col("timestamp") >= tu.lit_ts(lifetime_start)) & (F.col("timestamp") < tu.lit_ts(cutoff)) & F.col(key).isNotNull()
    )
    return ev.groupBy(key).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("amt").alias("amt_count"),
        F.sum("amt").alias("amt_sum"),
        F.max("amt").alias("amt_max"),
    ).select(key, tu.lit_ts(cutoff).alias("cutoff"), "transaction_count", "amt_count", "amt_sum", "amt_max")


def lifetime_after_cutoff(compacted: DataFrame, events_after: DataFrame, key: str, cutoff) -> DataFrame:
    """Lifetime max and sum per key and day from the compacted row plus daily tiles from ``cutoff`` on."""
    day = tu.US_PER_DAY
    cut_tile = tu.instant_micros(cutoff) // day
    tiles = tl.tile_table(events_after.where(F.col("timestamp") >= tu.lit_ts(cutoff)), [key], "timestamp", "1d", AMOUNT_AGGS)
    seed = compacted.select(
        key, F.lit(cut_tile).cast("long").alias(tl.TILE), F.col("amt_max").alias("_max__amt"), F.col("amt_sum").alias("_sum__amt"),
        F.col("amt_count").alias("_cnt__amt"),
    )
    both = tiles.unionByName(seed.select(*tiles.columns))
    f = tl.window_features(both, [key], "1d", AMOUNT_AGGS)
    names = [a.feature_name("1d") for a in AMOUNT_AGGS]
    return f.where(F.col(tl.TILE) > F.lit(cut_tile)).select(key, tu.us_ts(F.col(tl.TILE) * F.lit(day)).alias("timestamp"), *names)

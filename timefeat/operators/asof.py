"""Point-in-time (as-of) joins: the latest feature row available at spine time.

For every spine row at time ``t`` the matching feature row is the one with
the greatest order key among the rows of the same key whose availability
time is ``<= t``. The winning row is taken as a whole, nulls included, and
reads as null once ``t >= available_at + ttl``. Spine rows are returned
once each with all their columns; unknown keys, null keys and null times
get nulls.

Formulation: feature rows and spine rows are unioned and sorted per key by
time, and the last feature row is carried forward to each spine row
(``last(..., ignorenulls=True)`` over a running frame). No pairs are
enumerated. To keep one hot key from landing in a single task, the sort is
partitioned by ``(key, time block)``; each block is seeded with the last
feature row of all earlier blocks, found by a small per-(key, block) pass.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timefeat import timeutil as tu

DEFAULT_BLOCK = timedelta(days=1)


def daily_available(ts: Column | str, schedule="1d") -> Column:
    """Availability of a row produced by a batch job on ``schedule``: the end of its period."""
    step = tu.micros(schedule)
    return tu.floor_us(tu.ts_us(ts), step) + F.lit(step)


def reduce_features(
    features: DataFrame,
    keys: list[str],
    available_us: Column,
    order: list[Column],
    payload: list[str],
) -> DataFrame:
    """One candidate row per (keys, availability time): the greatest by ``order``.

    Rows that become available together can never be told apart by a later
    spine time, so only the latest of them can win. This pre-aggregation is
    map-side combinable and bounds a key's rows by its distinct availability times.
    """
    cond = available_us.isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    ordered = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.struct(*[F.col(p) for p in payload]).alias("p"))
    return (
        features.where(cond)
        .select(*[F.col(k) for k in keys], available_us.alias("_at"), ordered.alias("_row"))
        .groupBy(*keys, "_at")
        .agg(F.max("_row").alias("_row"))
        .select(*keys, "_at", F.col("_row.p").alias("_f"))
    )


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    keys: list[str],
    payload: list[str],
    available: Column,
    order: list[Column] | None = None,
    ttl=None,
    spine_keys: list[str] | None = None,
    spine_time: str = "timestamp",
    prefix: str | None = None,
    block=DEFAULT_BLOCK,
    out_names: dict[str, str] | None = None,
) -> DataFrame:
    """Left as-of join of ``features`` onto ``spine``.

    ``available`` is the feature rows' availability time in epoch
    microseconds; ``order`` ranks rows that share it (default: availability).
    Output columns are ``{prefix}__{payload}`` unless renamed by ``out_names``.
    """
    spine_keys = spine_keys or keys
    order = order or [available]
    names = {p: (out_names or {}).get(p, f"{prefix}__{p}" if prefix else p) for p in payload}
    todo = [p for p in payload if names[p] not in spine.columns]
    if not todo:
        return spine
    blk = tu.micros(block)
    feats = reduce_features(features, keys, available, order, todo)
    feats = feats.withColumn("_b", tu.index_of(F.col("_at"), blk))

    spine_cols = spine.columns
    t_us = tu.ts_us(spine_time)
    srows = spine.select(
        *[F.col(sk).alias(f"_k{i}") for i, sk in enumerate(spine_keys)],
        t_us.alias("_t"),
        F.struct(*[F.col(c) for c in spine_cols]).alias("_s"),
    ).withColumn("_b", tu.index_of(F.col("_t"), blk))
    fk = feats.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_at", "_f", "_b")
    kcols = [f"_k{i}" for i in range(len(keys))]

    # Seeds: for every (key, block) that holds spine rows, the last feature
    # row of all earlier blocks. One row per (key, block) on both sides.
    last_in_block = fk.groupBy(*kcols, "_b").agg(F.max(F.struct("_at", "_f")).alias("_v"))
    markers = srows.where(F.col("_b").isNotNull()).select(*kcols, "_b").distinct()
    u = last_in_block.withColumn("_m", F.lit(1)).unionByName(
        markers.withColumn("_m", F.lit(0)).withColumn("_v", F.lit(None).cast(last_in_block.schema["_v"].dataType))
    )
    wseed = Window.partitionBy(*kcols).orderBy("_b", "_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seeds = (
        u.withColumn("_seed", F.last("_v", ignorenulls=True).over(wseed))
        .where((F.col("_m") == 0) & F.col("_seed").isNotNull())
        .select(*kcols, "_b", F.col("_seed._at").alias("_at"), F.col("_seed._f").alias("_f"))
    )

    stype = srows.schema["_s"].dataType
    frows = fk.unionByName(seeds).select(
        *kcols, "_b", F.col("_at").alias("_t"), F.lit(0).alias("_tag"), F.struct(F.col("_at").alias("at"), F.col("_f").alias("f")).alias("_fv"), F.lit(None).cast(stype).alias("_s")
    )
    fvtype = frows.schema["_fv"].dataType
    srows2 = srows.select(*kcols, "_b", "_t", F.lit(1).alias("_tag"), F.lit(None).cast(fvtype).alias("_fv"), "_s")
    both = frows.unionByName(srows2)
    w = Window.partitionBy(*kcols, "_b").orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = F.last("_fv", ignorenulls=True).over(w)
    res = both.select("_tag", "_t", "_s", hit.alias("_hit")).where(F.col("_tag") == 1)
    valid = F.col("_hit").isNotNull()
    if ttl is not None:
        valid = valid & (F.col("_t") < F.col("_hit.at") + F.lit(tu.micros(ttl)))
    out = [F.col(f"_s.{c}").alias(c) for c in spine_cols]
    for p in todo:
        out.append(F.when(valid, F.col(f"_hit.f.{p}")).alias(names[p]))
    return res.select(*out)

"""Tiled sliding windows: per-interval partials shared by all window lengths.

Events are bucketed into tumbling tiles of length ``I``; a tile is labelled
by its end, so an event at 00:00 belongs to the tile ending at 00:10 for a
10-minute interval. A feature over window ``W`` at tile end ``T`` covers
``[T - W, T)``, i.e. the ``W / I`` tiles ending at ``T``. A spine row at time
``t`` reads the window ending at ``floor(t, I)``.

One ``groupBy(keys, tile)`` builds the partials (map-side combined), and one
window sort per key merges them for every window length at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.operators import aggregates as ag
from timefeat.operators.blocks import BLOCK, CONTEXT, block_size, with_blocks

TILE = "_tile"
ANCHOR = "_anchor"

@dataclass(frozen=True)
class Series:
    """An array of ``length / size`` consecutive windows, oldest first.

    Element ``k`` covers ``[T - length + k*size, T - length + (k+1)*size)``.
    """

    column: str
    function: str
    length: timedelta | str | int
    size: timedelta | str | int
    name: str | None = None

    def feature_name(self, interval_label: str) -> str:
        return self.name or f"{self.column}_{self.function}_series_{tu.label(self.length)}_{interval_label}"

    def as_agg(self) -> ag.Agg:
        return ag.Agg(self.column, self.function, self.size)


def _needed_columns(aggs, series) -> list[str]:
    cols = []
    for a in list(aggs) + [s.as_agg() for s in series]:
        if a.column not in cols:
            cols.append(a.column)
    return cols


def tile_table(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    interval,
    aggs: list[ag.Agg],
    series: list[Series] = (),
    tiebreak: str | None = None,
) -> DataFrame:
    """Partial aggregates per (keys, tile end index).

    Rows with a null key or null time are dropped: they can match nothing.
    """
    step = tu.micros(interval)
    all_aggs = list(aggs) + [s.as_agg() for s in series]
    cols = _needed_columns(aggs, series)
    us = tu.ts_us(time_col)
    tb = F.col(tiebreak) if tiebreak else None
    df = events.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in cols if c not in keys],
        us.alias("_us"),
        *([tb.cast("string").alias("_tb")] if tiebreak else []),
    )
    cond = F.col("_us").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    df = df.where(cond).withColumn(TILE, tu.index_of(F.col("_us"), step) + 1)
    df = df.withColumn("_o", ag.order_struct(F.col("_us"), F.col("_tb") if tiebreak else None))
    list_aggs = [a for a in all_aggs if a.kind in ag.LISTS]
    if list_aggs:
        # Ranking windows over (keys, tile) share this one exchange; the
        # tile aggregation below then needs no further shuffle.
        df = df.repartition(*[F.col(k) for k in keys], F.col(TILE))
        flags = {}
        for a in list_aggs:
            flags.update(ag.rank_flags(a, keys, TILE))
        df = df.select("*", *[v.alias(k) for k, v in flags.items()])
    partials: dict[str, Column] = {}
    for a in all_aggs:
        partials.update(ag.tile_partials(a))
    return df.groupBy(*keys, TILE).agg(*[v.alias(k) for k, v in partials.items()])


def _span(aggs, series, step) -> int | None:
    """Largest frame reach in tiles, or None when a lifetime window is present."""
    span = 0
    for a in aggs:
        if a.window is None:
            return None
        w = tu.micros(a.window)
        if w % step:
            raise ValueError(f"window {a.window} is not a multiple of the interval")
        span = max(span, w // step - 1)
    for s in series:
        span = max(span, tu.micros(s.length) // step - 1)
    return span


def window_features(
    tiles: DataFrame,
    keys: list[str],
    interval,
    aggs: list[ag.Agg],
    series: list[Series] = (),
    anchors: DataFrame | None = None,
    lifetime_start=None,
    block_tiles: int | None = None,
    before: bool = False,
) -> DataFrame:
    """Merge tile partials over each feature's window, which ends with the tile or, if *before*, where the tile begins.

    Returns ``keys, _tile, _anchor`` and one column per feature, one row per
    input tile and per anchor. Anchors are extra (keys, tile) points, such as
    spine lookups, that may hold no events of their own.
    """
    step = tu.micros(interval)
    lab = tu.label(interval)
    partial_cols = [c for c in tiles.columns if c not in keys and c != TILE]
    df = tiles.withColumn(ANCHOR, F.lit(False))
    if anchors is not None:
        a_rows = anchors.select(*keys, TILE).withColumn(ANCHOR, F.lit(True))
        for c in partial_cols:
            a_rows = a_rows.withColumn(c, F.lit(None).cast(tiles.schema[c].dataType))
        df = df.unionByName(a_rows)
    if lifetime_start is not None:
        first_tile = tu.instant_micros(lifetime_start) // step + 1
        # Partials before the lifetime start are ignored by lifetime windows.
        df = df.where(F.col(TILE) >= F.lit(first_tile)) if all(a.window is None for a in aggs) else df
    last = -1 if before else 0
    span = _span(aggs, series, step)
    part = [F.col(k) for k in keys]
    if span is not None:
        span -= last
        df = with_blocks(df, TILE, span, block_tiles or block_size(span))
        part = part + [F.col(BLOCK)]
    order = F.col(TILE)
    out = [*[F.col(k) for k in keys], F.col(TILE), F.col(ANCHOR)]
    for a in aggs:
        if a.window is None:
            frame = Window.partitionBy(*part).orderBy(order).rangeBetween(Window.unboundedPreceding, last)
        else:
            s = tu.micros(a.window) // step
            frame = Window.partitionBy(*part).orderBy(order).rangeBetween(last - (s - 1), last)
        out.append(ag.merged_feature(a, frame).alias(a.feature_name(lab)))
    for s in series:
        n = tu.micros(s.length) // tu.micros(s.size)
        m = tu.micros(s.size) // step
        st = -(tu.micros(s.length) // step)
        elems = []
        for k in range(n):
            frame = Window.partitionBy(*part).orderBy(order).rangeBetween(last + st + k * m + 1, last + st + (k + 1) * m)
            elems.append(ag.merged_feature(s.as_agg(), frame))
        out.append(F.array(*elems).alias(s.feature_name(lab)))
    res = df.select(*out, *([F.col(CONTEXT)] if span is not None else []))
    if span is not None:
        res = res.where(~F.col(CONTEXT)).drop(CONTEXT)
    return res


def tile_features(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    interval,
    aggs: list[ag.Agg],
    series: list[Series] = (),
    tiebreak: str | None = None,
    lifetime_start=None,
    out_time: str = "timestamp",
    block_tiles: int | None = None,
) -> DataFrame:
    """Feature rows at the end of every non-empty tile: ``keys, timestamp, features``."""
    tiles = tile_table(events, keys, time_col, interval, aggs, series, tiebreak)
    return features_from_tiles(tiles, keys, interval, aggs, series, lifetime_start, out_time, block_tiles)


def features_from_tiles(tiles, keys, interval, aggs, series=(), lifetime_start=None, out_time="timestamp", block_tiles=None):
    step = tu.micros(interval)
    f = window_features(tiles, keys, interval, aggs, series, lifetime_start=lifetime_start, block_tiles=block_tiles)
    names = [c for c in f.columns if c not in keys and c not in (TILE, ANCHOR)]
    return f.select(*keys, tu.us_ts(F.col(TILE) * F.lit(step)).alias(out_time), *names)


def lookup(
    spine: DataFrame,
    tiles: DataFrame,
    keys: list[str],
    interval,
    aggs: list[ag.Agg],
    view: str | dict,
    spine_keys: list[str] | None = None,
    spine_time: str = "timestamp",
    series: list[Series] = (),
    lifetime_start=None,
    spine_is_events: bool = False,
) -> DataFrame:
    """Attach ``{view}__{feature}`` windows ending at ``floor(t, I)`` to every spine row.

    ``view`` may map each aggregate to its own view name, so several views
    over the same events, keys and interval share one tile pass and one join.
    Feature columns the spine already holds are kept as supplied and not
    computed; when all are supplied the tiles are not read at all.

    ``spine_is_events`` says that every spine row is an event of the tiles. Each
    then finds its windows at its own tile, and no lookup points are added.
    """
    step = tu.micros(interval)
    lab = tu.label(interval)
    spine_keys = spine_keys or keys
    view_of = (lambda a: view[a]) if isinstance(view, dict) else (lambda a: view)
    wanted = [(a, f"{view_of(a)}__{a.feature_name(lab)}") for a in aggs]
    missing = [(a, n) for a, n in wanted if n not in spine.columns]
    if not missing:
        return spine
    aggs_m = [a for a, _ in missing]
    anchor_idx = tu.index_of(tu.ts_us(spine_time), step) + (1 if spine_is_events else 0)
    tagged = spine.withColumn("_lk_tile", anchor_idx)
    for sk, k in zip(spine_keys, keys):
        tagged = tagged.withColumn(f"_lk_{k}", F.col(sk))
    if spine_is_events:
        wf = window_features(tiles, keys, interval, aggs_m, series, lifetime_start=lifetime_start, before=True)
    else:
        cond = F.col("_lk_tile").isNotNull()
        for k in keys:
            cond = cond & F.col(f"_lk_{k}").isNotNull()
        anchors = tagged.where(cond).select(*[F.col(f"_lk_{k}").alias(k) for k in keys], F.col("_lk_tile").alias(TILE)).distinct()
        wf = window_features(tiles, keys, interval, aggs_m, series, anchors=anchors, lifetime_start=lifetime_start).where(F.col(ANCHOR))
    feats = wf.select(
        *[F.col(k).alias(f"_lk_{k}") for k in keys],
        F.col(TILE).alias("_lk_tile"),
        *[F.col(a.feature_name(lab)).alias(n) for a, n in missing],
    )
    joined = tagged.join(feats, on=[f"_lk_{k}" for k in keys] + ["_lk_tile"], how="left")
    fill = []
    for a, n in missing:
        c = F.col(n)
        if a.kind in ("count", "approx_count_distinct"):
            c = F.coalesce(c, F.lit(0).cast("long"))
        elif a.kind in ag.LISTS:
            c = F.coalesce(c, F.array().cast(joined.schema[n].dataType))
        fill.append(c.alias(n))
    return joined.select(*spine.columns, *fill)


def secondary_key_counts(
    events: DataFrame,
    keys: list[str],
    secondary: str,
    time_col: str,
    interval,
    window,
    name: str,
    block_tiles: int | None = None,
) -> DataFrame:
    """Event counts over a trailing window split by a second column that is not a lookup key.

    The result is an array of ``(type, count)`` structs sorted by the second
    column (nulls first), holding only values with events in the window.
    Partials are counts per (keys, tile, value), so a tile holds one entry per
    distinct value, and the window merge sums entries of equal value.
    """
    step = tu.micros(interval)
    s = tu.micros(window) // step
    cond = F.col(time_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    ev = events.where(cond).select(*keys, F.col(secondary).alias("_k"), (tu.index_of(tu.ts_us(time_col), step) + 1).alias(TILE))
    per = ev.groupBy(*keys, TILE, "_k").agg(F.count(F.lit(1)).alias("_c"))
    tiles = per.groupBy(*keys, TILE).agg(F.collect_list(F.struct("_k", "_c")).alias("_sec"))
    span = s - 1
    df = with_blocks(tiles, TILE, span, block_tiles or block_size(span))
    frame = Window.partitionBy(*[F.col(k) for k in keys], F.col(BLOCK)).orderBy(TILE).rangeBetween(-span, 0)
    flat = F.flatten(F.collect_list("_sec").over(frame))
    df = df.select(*keys, TILE, CONTEXT, flat.alias("_flat")).where(~F.col(CONTEXT))
    values = F.sort_array(F.array_distinct(F.transform("_flat", lambda x: x["_k"])))
    counts = F.transform(
        values,
        lambda v: F.struct(
            v.alias("type"),
            F.aggregate(F.filter("_flat", lambda x: x["_k"].eqNullSafe(v)), F.lit(0).cast("long"), lambda a, x: a + x["_c"]).alias("count"),
        ),
    )
    return df.select(*keys, tu.us_ts(F.col(TILE) * F.lit(step)).alias("timestamp"), counts.alias(name))


def features_in_range(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    interval,
    aggs: list[ag.Agg],
    start,
    end,
    tiebreak: str | None = None,
) -> DataFrame:
    """Feature rows of a run range ``[start, end)``, with no spine.

    Events are read from one longest window before ``start``; a row is
    emitted at the end of every non-empty tile that starts in the range.
    """
    step = tu.micros(interval)
    longest = max(tu.micros(a.window) for a in aggs if a.window is not None)
    lo = tu.instant_micros(start) - longest
    ev = events.where((tu.ts_us(time_col) >= F.lit(lo)) & (tu.ts_us(time_col) < F.lit(tu.instant_micros(end))))
    f = tile_features(ev, keys, time_col, interval, aggs, tiebreak=tiebreak)
    first_end = tu.instant_micros(start) + step
    return f.where((tu.ts_us("timestamp") >= F.lit(first_end)) & (tu.ts_us("timestamp") <= F.lit(tu.instant_micros(end))))

"""Streaming building blocks: decode, tile maintenance, continuous rows, latest values."""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.operators import tiles as tl
from timefeat.sources import streams as st
from timefeat.streaming import versions


def deduplicate(events: DataFrame, columns: list[str], time_col: str, delay: str = "24 hours") -> DataFrame:
    """Drop repeated events within the lateness bound; an empty column list means no deduplication.

    (An empty list must not reach ``dropDuplicates``, which would keep one row in all.)
    """
    if not columns:
        return events
    return events.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(columns)


def await_all(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def decode_stream(
    records: DataFrame,
    decoder: Callable[[DataFrame], DataFrame],
    columns: list[str],
    path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Decode raw records, once each, into a table partitioned by whether they are good (see ``sources.streams.decoded_rows``)."""
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    out = st.with_quarantine(decoder(records), columns).writeStream.format("parquet").partitionBy(st.GOOD)
    return out.option("checkpointLocation", checkpoint).trigger(**trig).start(path)


def tile_stream(
    events: DataFrame,
    log: Callable[[], DataFrame],
    tiles_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    time_col: str,
    interval,
    tile_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep tumbling-tile partials current: each micro-batch recomputes the tiles it touches.

    ``log()`` is the full, exactly-once event table the stream appends to;
    ``tiles_of`` turns events into tile partials (``tiles.tile_table``).
    Only log rows inside the touched tiles' time span are scanned.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        repair_tiles(batch, log, tiles_of, keys, time_col, interval, tile_path)

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(**trig).start()


def repair_tiles(
    records: DataFrame,
    log: Callable[[], DataFrame],
    tiles_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    time_col: str,
    interval,
    tile_path: str,
) -> None:
    """Recompute from the log every tile that ``records`` fall in, as a newer version; a no-op when there are none.

    Only log rows inside the touched tiles' time span are scanned.
    """
    step = tu.micros(interval)
    cond = F.col(time_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    touched = records.where(cond).select(*keys, (tu.index_of(tu.ts_us(time_col), step) + 1).alias("_t")).distinct()
    span = touched.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi")).first()
    if span is None or span["lo"] is None:
        return
    lo, hi = (span["lo"] - 1) * step, span["hi"] * step
    src = log().where((F.col(time_col) >= tu.lit_ts(lo)) & (F.col(time_col) < tu.lit_ts(hi)))
    src = src.withColumn("_t", tu.index_of(tu.ts_us(time_col), step) + 1).join(touched, keys + ["_t"], "left_semi").drop("_t")
    versions.write(tiles_of(src), tile_path, [*keys, tl.TILE])


def late_tile_stream(
    events: DataFrame,
    watermark: datetime | None,
    log: Callable[[], DataFrame],
    tiles_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    time_col: str,
    interval,
    tile_path: str,
    checkpoint: str,
):
    """Backfill of stateful tiles: recompute those that the watermark may have kept events out of.

    Run it after ``stateful_tile_stream`` over the same log, with the ``watermark`` that its query had reached (None: check all).
    A tile that began by then is recomputed whenever it gets an event, so the state's incomplete value never stays the newest.
    """
    step = tu.micros(interval)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        begun = tu.floor_us(tu.ts_us(time_col), step)
        late = batch if watermark is None else batch.where(begun <= F.lit(tu.instant_micros(watermark)))
        repair_tiles(late, log, tiles_of, keys, time_col, interval, tile_path)

    return events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stateful_tile_stream(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    interval,
    aggs,
    tile_path: str,
    checkpoint: str,
    watermark: str = "24 hours",
    dedupe: list[str] | None = None,
    available_now: bool = True,
):
    """Tiles kept in Spark's state store: a windowed ``groupBy`` under a watermark, in update mode.

    Each micro-batch appends the tiles it changed, as full tile values, with a
    write id; tiles older than the watermark are evicted from state. Records
    arriving behind the watermark are dropped by Spark and must be repaired
    from the log, see ``late_tile_stream``. Suits aggregates whose partials merge
    in state (counts, sums, means, extremes, moments, sketches), not the
    bounded lists, which need a ranking step.
    """
    from timefeat.operators import aggregates as ag

    step = tu.micros(interval)
    partials = {}
    for a in aggs:
        if a.kind in ag.LISTS or a.kind == "last":
            raise ValueError(f"{a.kind} partials need the recomputing tile stream")
        partials.update(ag.tile_partials(a))
    ev = events.withWatermark(time_col, watermark)
    if dedupe:
        ev = ev.dropDuplicatesWithinWatermark(dedupe)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    seconds = step // tu.US_PER_SECOND
    grouped = ev.where(cond).groupBy(*keys, F.window(time_col, f"{seconds} seconds").alias("_w")).agg(
        *[v.alias(k) for k, v in partials.items()]
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        tiles = batch.select(*keys, (F.unix_micros(F.col("_w.end")) / F.lit(step)).cast("long").alias(tl.TILE), *partials)
        versions.write(tiles, tile_path, [*keys, tl.TILE])

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return grouped.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(**trig).start()


def version_stream(rows: DataFrame, path: str, row_keys: list[str], checkpoint: str):
    """Store each batch of a stream as newer versions of the rows that ``row_keys`` identify."""
    per_batch = lambda batch, _: versions.write(batch, path, row_keys)
    return rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def continuous_stream(
    events: DataFrame,
    log: Callable[[], DataFrame],
    rows_of: Callable[[DataFrame], DataFrame],
    keys: list[str],
    time_col: str,
    longest_window,
    row_keys: list[str],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep per-event trailing-window rows current.

    A new event at ``t`` changes the rows of its key in ``[t, t + W)``. Each
    micro-batch rereads, per touched key, only the log rows in
    ``[min t - W, max t + W)`` (the window plus the reach of the change),
    recomputes the rows in ``[min t, max t + W)`` and stores them as newer
    versions of the rows that ``row_keys`` identify.
    """
    w = tu.micros(longest_window)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        cond = F.col(time_col).isNotNull()
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        ranges = batch.where(cond).groupBy(*keys).agg(
            F.min(tu.ts_us(time_col)).alias("_lo"), F.max(tu.ts_us(time_col)).alias("_hi")
        )
        span = ranges.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
        if span is None or span["lo"] is None:
            return
        # A global time bound first, so the log scan skips files and row
        # groups outside the batch's reach; then the exact per-key ranges.
        lo, hi = span["lo"] - w, span["hi"] + w
        scan = log().where((F.col(time_col) >= tu.lit_ts(lo)) & (F.col(time_col) < tu.lit_ts(hi)))
        src = scan.withColumn("_us", tu.ts_us(time_col)).join(ranges, keys, "inner")
        src = src.where((F.col("_us") >= F.col("_lo") - F.lit(w)) & (F.col("_us") < F.col("_hi") + F.lit(w)))
        keep = src.select(*keys, "_lo", "_hi").distinct()
        rows = rows_of(src.drop("_us", "_lo", "_hi"))
        rows = rows.join(keep, keys, "inner").where(
            (tu.ts_us(time_col) >= F.col("_lo")) & (tu.ts_us(time_col) < F.col("_hi") + F.lit(w))
        ).drop("_lo", "_hi")
        versions.write(rows, out_path, row_keys)

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(**trig).start()


def latest_value_stream(
    events: DataFrame,
    keys: list[str],
    time_col: str,
    columns: list[str],
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append every keyed, timed row to a feature table that as-of joins and latest readers use.

    Rows are kept, not overwritten, so the value at any past time can be
    read, and the latest-by-event-time reader does not depend on arrival order.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        cond = F.col(time_col).isNotNull()
        for c in keys:
            cond = cond & F.col(c).isNotNull()
        batch.where(cond).select(*columns).write.mode("append").parquet(table_path)

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(**trig).start()


def latest_by_key(table: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Current value per key: the row with the greatest ``order``, whatever its arrival."""
    best = table.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + values])

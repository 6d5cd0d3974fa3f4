"""A key holding a third of all rows is split over many window tasks, and results stay whole."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.operators import asof
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.operators.blocks import BLOCK, CONTEXT, with_blocks


def _events(spark, n=3000):
    # Made-up events: one "hot" key owns a third of them, spread over 30 days.
    start = datetime(2024, 1, 1)
    rows = [("hot" if i % 3 == 0 else f"k{i % 97}", start + timedelta(minutes=14 * i), float(i % 11)) for i in range(n)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_hot_key_rows_spread_over_blocks(spark):
    ev = _events(spark).withColumn("_us", tu.ts_us("ts"))
    day = tu.US_PER_DAY
    blocked = with_blocks(ev, "_us", span=day - 1, block=2 * day)
    hot = blocked.where((F.col("k") == "hot") & ~F.col(CONTEXT))
    assert hot.select(BLOCK).distinct().count() >= 10
    assert hot.count() == ev.where(F.col("k") == "hot").count()


def test_blocked_windows_equal_unblocked(spark):
    ev = _events(spark)
    aggs = [Agg("v", "sum", "1d"), Agg("v", "count", "3d")]
    small = tl.tile_features(ev, ["k"], "ts", "1h", aggs, block_tiles=80)
    large = tl.tile_features(ev, ["k"], "ts", "1h", aggs, block_tiles=100_000)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_asof_with_hot_key_blocks_keeps_every_spine_row(spark):
    ev = _events(spark)
    spine = ev.select("k", (F.col("ts") + F.expr("INTERVAL 7 MINUTES")).alias("timestamp"), F.monotonically_increasing_id().alias("sid"))
    small = asof.asof_join(spine, ev, ["k"], ["v"], available=tu.ts_us("ts"), prefix="f", block="6h")
    large = asof.asof_join(spine, ev, ["k"], ["v"], available=tu.ts_us("ts"), prefix="f", block="365d")
    a, b = sorted(map(tuple, small.collect())), sorted(map(tuple, large.collect()))
    assert a == b and len(a) == spine.count()

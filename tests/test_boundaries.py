"""Time rules at their edges and one microsecond either side; the future never leaks."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from timefeat import timeutil as tu
from timefeat.operators import asof
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import Agg
from timefeat.plans import fraud

US = timedelta(microseconds=1)
DAY = timedelta(days=1)


def test_daily_batch_row_becomes_visible_at_the_end_of_its_day_and_expires_with_ttl(spark):
    t0 = datetime(2024, 5, 1, 15, 30)
    feats = spark.createDataFrame([("u", t0, 1.0)], "user_id string, timestamp timestamp, amt double")
    visible = datetime(2024, 5, 2)
    times = [visible - US, visible, visible + US, visible + 30 * DAY - US, visible + 30 * DAY]
    spine = spark.createDataFrame([("u", t, i) for i, t in enumerate(times)], "user_id string, timestamp timestamp, i int")
    out = asof.asof_join(spine, feats, ["user_id"], ["amt"], available=asof.daily_available("timestamp"), ttl="30d", prefix="v")
    got = {r.i: r.v__amt for r in out.collect()}
    assert got == {0: None, 1: 1.0, 2: 1.0, 3: 1.0, 4: None}


def test_stream_row_is_visible_from_its_own_time(spark):
    t0 = datetime(2024, 5, 1, 15, 30)
    feats = spark.createDataFrame([("u", t0, 7)], "user_id string, timestamp timestamp, c long")
    spine = spark.createDataFrame([("u", t0 - US, 0), ("u", t0, 1), ("u", t0 + 7 * DAY - US, 2), ("u", t0 + 7 * DAY, 3)], "user_id string, timestamp timestamp, i int")
    out = asof.asof_join(spine, feats, ["user_id"], ["c"], available=tu.ts_us("timestamp"), ttl="7d", prefix="v")
    assert {r.i: r.v__c for r in out.collect()} == {0: None, 1: 7, 2: 7, 3: None}


def test_latest_visible_row_wins_as_a_whole_nulls_included(spark):
    feats = spark.createDataFrame(
        [("u", datetime(2024, 5, 1), 5, 50), ("u", datetime(2024, 5, 2), None, 60)], "user_id string, timestamp timestamp, a long, b long"
    )
    spine = spark.createDataFrame([("u", datetime(2024, 5, 2, 12))], "user_id string, timestamp timestamp")
    r = asof.asof_join(spine, feats, ["user_id"], ["a", "b"], available=tu.ts_us("timestamp"), prefix="v").first()
    assert (r.v__a, r.v__b) == (None, 60)


def test_tile_window_edges(spark):
    end = datetime(2024, 5, 1, 1, 0)
    ev = spark.createDataFrame(
        [("u", end - timedelta(hours=1), 1), ("u", end - timedelta(hours=1) - US, 10), ("u", end - US, 100)],
        "k string, ts timestamp, v int",
    )
    out = tl.tile_features(ev, ["k"], "ts", "10m", [Agg("v", "sum", "1h")])
    got = {r.timestamp: r.v_sum_1h_10m for r in out.collect()}
    assert got[end] == 101
    assert got[end - timedelta(minutes=50)] == 11


def test_future_events_never_change_past_features(spark):
    txns = fraud.transactions(spark, __import__("tests.conftest", fromlist=["tables"]).tables("sf0.01"))
    cut = datetime(2024, 3, 1)
    spine = txns.where(F.col("timestamp") < cut).select("user_id", "timestamp", F.lit("request").alias("kind"))
    full = fraud.with_user_transaction_counts(fraud.with_last_transaction_amount(spine, txns), txns)
    past_only = txns.where(F.col("timestamp") < cut)
    trimmed = fraud.with_user_transaction_counts(fraud.with_last_transaction_amount(spine, past_only), past_only)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, trimmed.collect()))


def test_repartitioning_changes_nothing(spark):
    txns = fraud.transactions(spark, __import__("tests.conftest", fromlist=["tables"]).tables("sf0.01"))
    a = fraud.user_transaction_counts(txns)
    b = fraud.user_transaction_counts(txns.repartition(13, "merchant"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))

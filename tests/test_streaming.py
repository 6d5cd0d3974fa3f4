"""Stream jobs fed in several micro-batches, stopped and restarted, equal the batch answer.

The test tables are split by arrival time into files that are added to a
source folder between runs; late records and producer retries come with them.
"""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import duck
from timefeat.plans import streams
from timefeat.streaming import versions


def _staged(spark, scratch, table, order, parts=4):
    df = spark.read.parquet(os.path.join(tables("sf0.01"), f"{table}.parquet"))
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    out = []
    for p in range(1, parts + 1):
        d = os.path.join(scratch, "staging", f"{table}-{p}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(d)
        out.append([os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")][0])
    src = os.path.join(scratch, "source", f"{table}.parquet")
    os.makedirs(src)
    return out, os.path.dirname(src), src


def _add(files, src):
    """Copy files into the source folder with increasing modification times (arrival order)."""
    import time

    for f in files:
        n = len([x for x in os.listdir(src) if x.endswith(".parquet")])
        dst = os.path.join(src, f"part-{n:03d}.parquet")
        shutil.copy(f, dst)
        stamp = time.time() + n
        os.utime(dst, (stamp, stamp))


@pytest.fixture(scope="module")
def con():
    return duck(tables("sf0.01"))


def test_stateful_tiles_equal_recomputed_tiles_for_on_time_data(spark, scratch):
    from timefeat.operators import tiles as tl
    from timefeat.plans import ads
    from timefeat.sources import streams as st
    from timefeat.streaming import jobs as sj
    from tests.oracle import compare_rows

    files, folder, src = _staged(spark, scratch, "ad_impressions", ["timestamp", "auction_id"], parts=3)
    _add(files, src)
    events = ads.impression_events(st.file_stream(spark, folder, "ad_impressions", streams.IMPRESSION_SCHEMA, max_files=1))
    path, ck = os.path.join(scratch, "tiles"), os.path.join(scratch, "ck")
    sj.await_all(sj.stateful_tile_stream(events, ["user_id"], "timestamp", "1h", ads.IMPRESSION_AGGS, path, ck))
    stateful = tl.features_from_tiles(versions.current_rows(spark, path, ["user_id", tl.TILE]), ["user_id"], "1h", ads.IMPRESSION_AGGS)
    batch = ads.user_impression_counts(spark.read.parquet(os.path.join(tables("sf0.01"), "ad_impressions.parquet")))
    assert compare_rows([tuple(r) for r in stateful.collect()], [tuple(r) for r in batch.collect()]) is None


def test_records_behind_the_watermark_are_repaired_from_the_log(spark, scratch):
    from timefeat.operators import tiles as tl
    from timefeat.plans import ads
    from timefeat.sources import streams as st
    from timefeat.streaming import jobs as sj
    from tests.oracle import compare_rows

    files, folder, src = _staged(spark, scratch, "ad_impressions", ["timestamp", "auction_id"], parts=3)
    _add(list(reversed(files)), src)
    events = ads.impression_events(st.file_stream(spark, folder, "ad_impressions", streams.IMPRESSION_SCHEMA, max_files=1))
    path, ck = os.path.join(scratch, "tiles"), os.path.join(scratch, "ck")
    sj.await_all(sj.stateful_tile_stream(events, ["user_id"], "timestamp", "1h", ads.IMPRESSION_AGGS, path, ck, watermark="1 hour"))
    log = lambda: ads.impression_events(spark.read.parquet(src))
    late = ads.impression_events(spark.read.parquet(*files[:2]))
    sj.repair_tiles(late, log, ads.user_impression_counts_tiles, ["user_id"], "timestamp", "1h", path)
    repaired = tl.features_from_tiles(versions.current_rows(spark, path, ["user_id", tl.TILE]), ["user_id"], "1h", ads.IMPRESSION_AGGS)
    batch = ads.user_impression_counts(spark.read.parquet(os.path.join(tables("sf0.01"), "ad_impressions.parquet")))
    assert compare_rows([tuple(r) for r in repaired.collect()], [tuple(r) for r in batch.collect()]) is None


def test_latest_start_position_takes_only_new_records(spark, scratch):
    files, folder, src = _staged(spark, scratch, "stream_records", ["arrival_ts", "sequence_number"], parts=2)
    _add(files[:1], src)
    run = os.path.join(scratch, "run")
    assert streams.decode_transaction_stream_job(spark, folder, run, position="latest").count() == 0
    _add(files[1:], src)
    found = streams.decode_transaction_stream_job(spark, folder, run, position="latest").count()
    first_max = spark.read.parquet(files[0]).agg(F.max("arrival_ts")).first()[0]
    second = spark.read.parquet(files[1]).where(F.col("arrival_ts") > first_max)
    assert found == streams.st.decode_transactions(second).where("_good").count() > 0
    bad = streams.st.quarantined_rows(spark, f"{run}/transactions").select("sequence_number", "data").collect()
    expected = streams.st.quarantined(streams.st.decode_transactions(second)).select("sequence_number", "data").collect()
    assert sorted(bad) == sorted(expected) and bad

"""Per-period history: reruns replace exactly their periods; one run equals many."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from timefeat.plans import ads, fraud, materialized, repairs, streams
from timefeat.sinks import periods


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_run_equals_many_and_reruns_replace(spark, scratch):
    txns = fraud.transactions(spark, tables("sf0.01"))
    whole, pieces = os.path.join(scratch, "whole"), os.path.join(scratch, "pieces")
    compute = lambda s, e: materialized.transaction_counts_range(txns, s, e)
    periods.backfill(spark, compute, whole, "2024-02-01", "2024-03-01")
    for s, e in [("2024-02-01", "2024-02-10"), ("2024-02-10", "2024-02-11"), ("2024-02-11", "2024-03-01")]:
        periods.backfill(spark, compute, pieces, s, e)
    a, b = periods.read_periods(spark, whole), periods.read_periods(spark, pieces)
    assert _rows(a) == _rows(b) and a.count() > 0
    periods.backfill(spark, compute, pieces, "2024-02-05", "2024-02-15")
    assert _rows(periods.read_periods(spark, pieces)) == _rows(a)


def test_rerun_of_a_period_without_rows_leaves_it_empty(spark, scratch):
    txns = fraud.transactions(spark, tables("sf0.01"))
    path = os.path.join(scratch, "t")
    compute = lambda s, e: materialized.transaction_counts_range(txns, s, e)
    periods.backfill(spark, compute, path, "2024-02-01", "2024-02-05")
    before = periods.read_periods(spark, path)
    day = F.date_format("timestamp", "yyyy-MM-dd")
    assert before.where(day == "2024-02-03").count() > 0
    periods.backfill(spark, lambda s, e: compute(s, e).limit(0), path, "2024-02-03", "2024-02-04")
    after = periods.read_periods(spark, path)
    assert after.where(day == "2024-02-03").count() == 0
    assert _rows(after) == _rows(before.where(day != "2024-02-03"))


def test_reading_some_days_opens_only_their_files(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.range(0, 240, 1, 4).select("id", F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 3600).alias("timestamp"))
    for _ in range(2):
        periods.backfill(spark, lambda s, e: rows, path, "2024-01-01", "2024-01-11", folders=True)
    some = periods.read_periods(spark, path, "2024-01-03", "2024-01-04")
    assert _rows(some.select("id")) == [(i,) for i in range(48, 96)]
    files = [os.path.join(at, f) for at, _, names in os.walk(f"{path}/data") for f in names if f.endswith(".parquet")]
    assert len(files) == 2 * 10
    for f in files:  # unreadable files of other days do no harm
        if "period=2024-01-03" not in f and "period=2024-01-04" not in f:
            open(f, "w").close()
    assert periods.read_periods(spark, path, "2024-01-03", "2024-01-04").count() == 48


def test_backfill_matches_the_view_in_its_range(spark):
    folder = tables("sf0.01")
    got = materialized.backfill_feature_history_job(spark, folder)
    view = fraud.user_transaction_counts_job(spark, folder).where(
        (F.col("timestamp") >= datetime(2024, 2, 1)) & (F.col("timestamp") < datetime(2024, 6, 1))
    )
    assert _rows(got) == _rows(view)


def test_lifetime_through_compacted_tiles_equals_raw(spark):
    folder = tables("sf0.01")
    via = materialized.user_lifetime_amount_compacted(spark, folder, "2024-04-01")
    raw = fraud.user_lifetime_amount_job(spark, folder).where(F.col("timestamp") > datetime(2024, 4, 1))
    a, b = _rows(via), _rows(raw)
    assert len(a) == len(b) and len(a) > 0
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and abs((x[3] or 0) - (y[3] or 0)) < 1e-6


def test_ingest_rejects_bad_batches_and_is_idempotent(spark, scratch):
    from timefeat.sources import landing

    schema = "user_id string, timestamp timestamp, user_login_count_7d bigint, user_login_count_30d bigint"
    good = spark.createDataFrame(
        [("u1", datetime(2024, 1, 1), 1, 2), ("u1", datetime(2024, 1, 1), 1, 2), (None, datetime(2024, 1, 1), 1, 1), ("u2", None, 1, 1)],
        "user_id string, timestamp timestamp, user_login_count_7d int, user_login_count_30d long",
    )
    path = os.path.join(scratch, "t")
    landing.ingest(spark, good, schema, ["user_id", "timestamp"], path)
    landing.ingest(spark, good, schema, ["user_id", "timestamp"], path)
    assert _rows(spark.read.parquet(path)) == [("u1", datetime(2024, 1, 1), 1, 2)]
    missing = good.drop("user_login_count_30d")
    with pytest.raises(landing.SchemaMismatch):
        landing.ingest(spark, missing, schema, ["user_id", "timestamp"], path)
    wrong = good.withColumn("user_login_count_7d", F.lit("many"))
    with pytest.raises(landing.SchemaMismatch):
        landing.ingest(spark, wrong, schema, ["user_id", "timestamp"], path)


def test_landed_pushes_are_readable_as_a_stream(spark, scratch):
    from timefeat.sources import landing

    schema = "user_id string, timestamp timestamp, clicked bigint"
    rows = spark.createDataFrame([("u", datetime(2024, 1, 1), 1), ("u", datetime(2024, 1, 1), 1), (None, datetime(2024, 1, 1), 0)], schema)
    landed, quarantine = os.path.join(scratch, "landed"), os.path.join(scratch, "quarantine")
    landing.land(rows, schema, ["user_id", "timestamp"], landed, quarantine)
    assert spark.read.parquet(quarantine).count() == 1
    q = spark.readStream.schema(schema).parquet(landed).writeStream.format("memory").queryName("landed_rows").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("landed_rows").count() == 2


def test_rerun_of_distinct_ads_replaces_its_day(spark, scratch):
    table = os.path.join(scratch, "distinct_ads")
    first = _rows(ads.user_distinct_ad_count_7d_job(spark, tables("sf0.01"), table))
    again = _rows(ads.user_distinct_ad_count_7d_job(spark, tables("sf0.01"), table, "2024-03-01", "2024-03-02"))
    assert first and first == again


@pytest.mark.parametrize("job, day", [
    (materialized.user_distinct_merchant_count_30d_job, {"start": "2024-03-01", "end": "2024-03-02"}),
    (materialized.user_credit_card_issuer_history_job, {"start": "2020-03-01", "end": "2020-03-02"}),
    (materialized.backfill_feature_history_job, {"start": "2024-03-01", "end": "2024-03-02"}),
    (materialized.latest_feature_snapshot_job, {}),
    (streams.ingest_user_login_counts_job, {}),
])
def test_rerun_on_the_same_table_repeats_nothing(spark, scratch, job, day):
    table = os.path.join(scratch, "table")
    first = _rows_with_nulls(job(spark, tables("sf0.01"), table=table))
    assert first and first == _rows_with_nulls(job(spark, tables("sf0.01"), table=table, **day))


def _rows_with_nulls(df):
    return sorted(map(repr, df.collect()))


def test_repair_of_late_transactions_gives_the_right_history_once(spark, scratch):
    table = os.path.join(scratch, "counts")
    folder = tables("sf0.01")
    assert repairs.late_transaction_repair_job(spark, folder, table).count() > 0
    assert _rows(periods.read_periods(spark, table)) == _rows(fraud.user_transaction_counts_job(spark, folder))
    assert repairs.late_transaction_repair_job(spark, folder, table).count() == 0


def test_days_before_a_late_landing_keep_their_stored_version(spark, scratch):
    rows = [  # user, id, event time, landing day
        ("u", "a", datetime(2024, 1, 1, 5), "01"), ("u", "b", datetime(2024, 1, 2, 5), "04"),
        ("u", "c", datetime(2024, 1, 3, 5), "03"), ("v", "d", datetime(2024, 1, 5, 5), "05"), ("v", "e", datetime(2024, 1, 7, 5), None),
    ]
    txns = spark.createDataFrame(rows, "user_id string, transaction_id string, timestamp timestamp, partition_2 string")
    txns = txns.withColumns({"partition_0": F.lit("2024"), "partition_1": F.lit("01")})
    table = os.path.join(scratch, "counts")
    first = periods.write_periods_of(spark, repairs.published_transaction_counts(txns), table, "timestamp")
    fixed = repairs.repair_transaction_counts(spark, txns, table)
    assert _rows_with_nulls(fixed.select(F.dayofmonth("timestamp"), "transaction_count_1d_1d", "transaction_count_30d_1d", "published_transaction_count_30d_1d")) == \
        _rows_with_nulls(spark.createDataFrame([(3, 1, 2, None), (4, 1, 3, 2)], fixed.select(
            F.dayofmonth("timestamp"), "transaction_count_1d_1d", "transaction_count_30d_1d", "published_transaction_count_30d_1d").schema))
    newest = spark.read.parquet(f"{table}/manifest").groupBy("period").agg(F.max("version").alias("version"))
    assert {r.period for r in newest.where(F.col("version") == first).collect()} == {"2024-01-02", "2024-01-06", "2024-01-08"}

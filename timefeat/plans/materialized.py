"""Materialized feature tables: per-period history, backfills, snapshots, compaction.

Each job writes the table at ``table`` and returns it, read back as the current version.
Rerun on the same table, it replaces exactly the periods (or the snapshot) it covers.
Without a path it starts a new table in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.session import utc_jobs
from timefeat import session
from timefeat import timeutil as tu
from timefeat.plans import fraud
from timefeat.sinks import compaction, periods
from timefeat.sources import tables as tb

RUN_START = "2024-01-01"
RUN_END = "2024-07-01"


def distinct_merchant_history(spark: SparkSession, txns: DataFrame, path: str, start=RUN_START, end=RUN_END) -> str:
    """Exact 30-day distinct merchant counts, written one daily run period at a time."""

    def compute(s, e):
        return fraud.user_distinct_merchant_count_30d(txns, s, e)

    return periods.backfill(spark, compute, path, start, end)


def user_distinct_merchant_count_30d_job(
    spark: SparkSession, folder: str, table: str | None = None, start=RUN_START, end=RUN_END
) -> DataFrame:
    """Exact distinct merchants per user for each daily run over 30 days, written one run period at a time."""
    path = table or session.run_dir(spark, "distinct_merchant_30d")
    distinct_merchant_history(spark, fraud.transactions(spark, folder), path, start, end)
    return periods.read_periods(spark, path)


def user_credit_card_issuer_history_job(
    spark: SparkSession, folder: str, start="2017-01-01", end=RUN_END, table: str | None = None
) -> DataFrame:
    """Card issuer of every holder record signed up in a run range, written per daily period."""
    path = table or session.run_dir(spark, "credit_card_issuer")
    users = fraud.users(spark, folder)
    periods.backfill(
        spark, lambda s, e: fraud.user_credit_card_issuer_history(users, s, e), path, start, end, time_col="signup_timestamp"
    )
    return periods.read_periods(spark, path)


def transaction_counts_range(txns: DataFrame, start, end) -> DataFrame:
    """user_transaction_counts rows stamped in ``[start, end)``; windows read 90 days back."""
    lookback = tu.instant(start) - timedelta(days=90)
    ev = tb.card_transactions_range(txns, lookback, end)
    f = fraud.user_transaction_counts(ev)
    return f.where((F.col("timestamp") >= tu.lit_ts(start)) & (F.col("timestamp") < tu.lit_ts(end)))


def backfill_feature_history_job(
    spark: SparkSession, folder: str, start="2024-02-01", end="2024-06-01", table: str | None = None
) -> DataFrame:
    """Daily transaction-count history for ``[start, end)``, one partition per period."""
    path = table or session.run_dir(spark, "transaction_counts_history")
    txns = fraud.transactions(spark, folder)
    periods.backfill(spark, lambda s, e: transaction_counts_range(txns, s, e), path, start, end, folders=True)
    return periods.read_periods(spark, path)


def compact_lifetime_tiles_job(spark: SparkSession, folder: str, cutoff="2024-04-01", table: str | None = None) -> DataFrame:
    """Lifetime partials before ``cutoff`` rolled into one stored row per user."""
    path = table or session.run_dir(spark, "lifetime_compacted")
    txns = fraud.unique_transactions(fraud.transactions(spark, folder))
    periods.write_snapshot(spark, compaction.compact(txns, "user_id", cutoff, fraud.LIFETIME_START), path)
    return periods.read_periods(spark, path)


def user_lifetime_amount_compacted_job(spark: SparkSession, folder: str, cutoff="2024-04-01") -> DataFrame:
    """Lifetime max and sum per user and day after the cutoff, read through the compacted table."""
    return user_lifetime_amount_compacted(spark, folder, cutoff)


def user_lifetime_amount_compacted(spark: SparkSession, folder: str, cutoff="2024-04-01") -> DataFrame:
    """Lifetime amounts from the cutoff on, read through the compacted table."""
    compacted = compact_lifetime_tiles_job(spark, folder, cutoff)
    txns = fraud.unique_transactions(fraud.transactions(spark, folder))
    return compaction.lifetime_after_cutoff(compacted, txns, "user_id", cutoff)


def latest_feature_snapshot(spark: SparkSession, folder: str, as_of="2024-07-01") -> DataFrame:
    """Current fraud features per user at ``as_of``: the rows an online lookup would read."""
    txns = fraud.transactions(spark, folder)
    users = fraud.users(spark, folder)
    logins = tb.read(spark, folder, "user_login_counts")
    ids = (
        txns.select("user_id").unionByName(users.select("user_id")).unionByName(logins.select("user_id"))
        .where(F.col("user_id").isNotNull()).distinct()
    )
    spine = ids.withColumn("timestamp", tu.lit_ts(as_of))
    s = fraud.with_last_transaction_amount(spine, txns)
    s = fraud.with_credit_card_issuer(s, users)
    s = fraud.with_login_counts(s, logins)
    s = fraud.with_user_transaction_counts(s, txns)
    return s.select(
        "user_id", "last_transaction_amount__amt", "user_credit_card_issuer__credit_card_issuer",
        "user_login_counts__user_login_count_7d",
        "user_transaction_counts__transaction_count_1d_1d", "user_transaction_counts__transaction_count_30d_1d",
        "user_transaction_counts__transaction_count_90d_1d",
    )


def latest_feature_snapshot_job(spark: SparkSession, folder: str, as_of="2024-07-01", table: str | None = None) -> DataFrame:
    """Current fraud features per user at a given time, written as a replaced snapshot table."""
    path = table or session.run_dir(spark, "fraud_snapshot")
    periods.write_snapshot(spark, latest_feature_snapshot(spark, folder, as_of), path)
    return periods.read_periods(spark, path)


utc_jobs(globals())

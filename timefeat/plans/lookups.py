"""Point-in-time lookups that read stored feature tables instead of raw events.

What a table held when it was written is what its lookups give: events that land later
change nothing until their periods are run again. Each job reads the table at ``table``,
or writes a new one first when no path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat import session
from timefeat import timeutil as tu
from timefeat.operators import asof
from timefeat.operators import tiles as tl
from timefeat.operators.aggregates import partial_names
from timefeat.plans import fraud, materialized, streams
from timefeat.session import utc_jobs
from timefeat.sinks import periods
from timefeat.sources import tables as tb

HISTORY_START = "2022-05-01"
HISTORY_END = "2024-07-03"


def with_latest_keyword_click(spine: DataFrame, pushes: DataFrame, spine_time: str = "timestamp") -> DataFrame:
    """Latest click value pushed for the keyword by spine time; expires after 30 days."""
    at = tu.ts_us("timestamp")
    return asof.asof_join(
        spine, pushes, ["content_keyword"], ["clicked"], available=at, order=[at, F.col("clicked")],
        ttl="30d", spine_time=spine_time, prefix="keyword_clicks_latest",
    )


def with_adult_flag(spine: DataFrame, flags: DataFrame, spine_time: str = "timestamp") -> DataFrame:
    """Adult flag of the user's latest transaction that a daily run had published; expires after 100 days."""
    return asof.asof_join(
        spine, flags, ["user_id"], ["user_is_adult"], available=asof.daily_available("timestamp"),
        order=[tu.ts_us("timestamp"), F.col("transaction_id"), tu.ts_us("signup_timestamp")],
        ttl="100d", spine_time=spine_time, prefix="transaction_user_is_adult",
    )


def with_stored_transaction_counts(spine: DataFrame, history: DataFrame, start, end, spine_time: str = "timestamp") -> DataFrame:
    """Transaction counts over the 1, 30 and 90 whole days before the spine row's day, from daily history.

    Users have history rows only for days with transactions, so windows add up the stored
    one-day counts. Windows that ``[start, end)`` does not cover give null.
    """
    day = tu.US_PER_DAY
    tiles = history.select(
        "user_id",
        tu.index_of(tu.ts_us("timestamp"), day).alias(tl.TILE),
        F.col("transaction_count_1d_1d").alias(partial_names(fraud.COUNT_AGGS[0])[0]),
    )
    found = tl.lookup(spine, tiles, ["user_id"], "1d", fraud.COUNT_AGGS, "user_transaction_counts", spine_time=spine_time)
    last = tu.floor_us(tu.ts_us(spine_time), day)
    counts = {}
    for agg in fraud.COUNT_AGGS:
        name = f"user_transaction_counts__{agg.feature_name('1d')}"
        first = last - F.lit(tu.micros(agg.window) - day)
        uncovered = (first < tu.instant_micros(start)) | (last >= tu.instant_micros(end))
        counts[name] = F.when(~F.coalesce(uncovered, F.lit(False)), F.col(name))
    return found.withColumns(counts)


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.payment_requests(spark, folder).select("request_id", "user_id", "timestamp")


def keyword_clicks_lookup_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """For each ad impression, the latest click value pushed for its keyword by then; 30-day expiry."""
    if table:
        pushes = spark.read.schema(streams.KEYWORD_PUSH_SCHEMA).parquet(table)
    else:
        pushes = streams.land_keyword_click_pushes_job(spark, folder)
    spine = tb.read(spark, folder, "ad_impressions").select("auction_id", "ad_id", "content_keyword", "timestamp")
    return with_latest_keyword_click(spine, pushes)


def transaction_user_is_adult_lookup_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """For each payment request, the adult flag of the user's latest published transaction; 100-day expiry."""
    if not table:
        table = session.run_dir(spark, "transaction_user_is_adult")
        flags = fraud.transaction_user_is_adult(fraud.transactions(spark, folder), fraud.users(spark, folder))
        periods.write_periods_of(spark, flags, table, "timestamp")
    return with_adult_flag(_payments(spark, folder), periods.read_periods(spark, table))


def user_transaction_counts_history_lookup_job(
    spark: SparkSession, folder: str, table: str | None = None, start=HISTORY_START, end=HISTORY_END
) -> DataFrame:
    """For each payment request, the user's counts over the 1, 30 and 90 days before its day, from stored history."""
    if table:
        history = periods.read_periods(spark, table)
    else:
        history = materialized.backfill_feature_history_job(spark, folder, start, end)
    return with_stored_transaction_counts(_payments(spark, folder), history, start, end)


utc_jobs(globals())

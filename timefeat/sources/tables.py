"""Batch table readers and time-range scans.

Tables are Parquet datasets named ``{folder}/{name}.parquet``. Range scans
always filter on the exact event time, and add a filter on the landing or
date partition columns so that Spark can skip files or row groups
(``PartitionFilters`` for partitioned layouts, ``PushedFilters`` otherwise).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat import timeutil as tu

TRANSACTION_COLUMNS = ["user_id", "transaction_id", "category", "amt", "is_fraud", "merchant", "merch_lat", "merch_long", "timestamp"]
IMPRESSION_COLUMNS = [
    "clicked", "auction_id", "num_ads_bid", "ad_id", "ad_campaign_id", "partner_domain_name", "content_keyword",
    "ad_content_id", "ad_group_id", "ad_display_placement", "ad_destination_domain_id", "partner_id", "is_pwa",
    "user_uuid", "timestamp",
]
SESSION_EVENTS_SCHEMA = "session int, aid int, ts int, type string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(table_path(folder, name))


def time_range(df: DataFrame, time_col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= time < end``; a missing bound is open."""
    c = F.col(time_col)
    if start is not None:
        df = df.where(c >= tu.lit_ts(start))
    if end is not None:
        df = df.where(c < tu.lit_ts(end))
    return df


def _tuple_cmp(cols: list[Column], vals: list[str], op: str) -> Column:
    """Lexicographic comparison of zero-padded partition strings, as plain predicates."""
    c, v = cols[0], vals[0]
    if len(cols) == 1:
        return c >= F.lit(v) if op == ">=" else c <= F.lit(v)
    strict = c > F.lit(v) if op == ">=" else c < F.lit(v)
    return strict | ((c == F.lit(v)) & _tuple_cmp(cols[1:], vals[1:], op))


def landing_day_filter(parts: list[str], first_day, last_day) -> Column:
    """Landing partitions (year, month, day strings) between two days, inclusive."""
    cols = [F.col(p) for p in parts]
    a = [first_day.strftime("%Y"), first_day.strftime("%m"), first_day.strftime("%d")]
    b = [last_day.strftime("%Y"), last_day.strftime("%m"), last_day.strftime("%d")]
    return _tuple_cmp(cols, a, ">=") & _tuple_cmp(cols, b, "<=")


def card_transactions_range(
    df: DataFrame,
    start=None,
    end=None,
    landing_lag: timedelta = timedelta(days=2),
    partitions: tuple[str, str, str] = ("partition_0", "partition_1", "partition_2"),
) -> DataFrame:
    """Transactions with ``start <= timestamp < end``, read from the landing partitions that can hold them.

    A row lands on its event day or up to ``landing_lag`` later, so the scan
    covers landing days from start's day to end's day plus the lag.
    """
    if start is not None or end is not None:
        s = tu.instant(start) if start is not None else None
        e = tu.instant(end) if end is not None else None
        if s is not None and e is not None:
            last = (e - timedelta(microseconds=1)) + landing_lag
            df = df.where(landing_day_filter(list(partitions), s, last))
        elif s is not None:
            cols = [F.col(p) for p in partitions]
            df = df.where(_tuple_cmp(cols, [s.strftime("%Y"), s.strftime("%m"), s.strftime("%d")], ">="))
        else:
            last = (e - timedelta(microseconds=1)) + landing_lag
            cols = [F.col(p) for p in partitions]
            df = df.where(_tuple_cmp(cols, [last.strftime("%Y"), last.strftime("%m"), last.strftime("%d")], "<="))
    return time_range(df, "timestamp", start, end)


def impressions_range(df: DataFrame, start=None, end=None, date_col: str = "datestr", time_col: str = "timestamp") -> DataFrame:
    """Rows with ``start <= time < end``, pruned by the UTC date partition."""
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(tu.instant(start).strftime("%Y-%m-%d")))
    if end is not None:
        last = tu.instant(end) - timedelta(microseconds=1)
        df = df.where(F.col(date_col) <= F.lit(last.strftime("%Y-%m-%d")))
    return time_range(df, time_col, start, end)


def session_events(spark: SparkSession, folder: str) -> DataFrame:
    """Session events with their declared schema; epoch seconds become timestamps."""
    df = read(spark, folder, "session_events", SESSION_EVENTS_SCHEMA)
    return df.select("session", "aid", F.timestamp_seconds(F.col("ts").cast("long")).alias("ts"), "type")


def dedupe_by(df: DataFrame, column: str) -> DataFrame:
    """One row per id. Repeated ids repeat the whole row, so any copy will do.

    Hashing on the id spreads the work evenly whatever the key skew.
    """
    return df.dropDuplicates([column])


def catalog_table(spark: SparkSession, name: str, time_col: str = "timestamp", start=None, end=None, date_col: str | None = None) -> DataFrame:
    """A catalog table limited to a time range, pruned by its date partition column when it has one."""
    df = spark.table(name)
    if date_col is None:
        return time_range(df, time_col, start, end)
    return impressions_range(df, start, end, date_col, time_col)
